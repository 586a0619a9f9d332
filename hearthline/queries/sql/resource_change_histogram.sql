-- uses: compare_baseline_reform, pretax
WITH differences AS (
    SELECT (100 * (published - reform_resources::DECIMAL(18, 2)))::BIGINT AS x
    FROM compare_baseline_reform JOIN pretax USING (serial, pernum)
), bins AS (
    SELECT min(x) AS lowest, max(x) - min(x) AS span, unnest(generate_series(1, if(span = 0, 1, 30))) AS bin
    FROM differences
    HAVING count(x) > 0
)
SELECT bin::INT AS bin, (lowest + (bin - 1) * span / 30) / 100 AS lo, (lowest + bin * span / 30) / 100 AS hi,
       (SELECT count(*) FROM differences
        WHERE 30 * (x - lowest) >= (bin - 1) * span AND (30 * (x - lowest) < bin * span OR bin = 30 OR span = 0)) AS n
FROM bins
