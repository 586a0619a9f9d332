-- uses: subsidy_recipients
WITH bands AS (
    SELECT band_order, sum(wt) AS population, sum(wt * spm_caphousesub) / sum(wt) / 12 AS monthly_subsidy,
           if(count(spm_totval) = count(*), sum(wt * spm_totval) / sum(wt), NULL) AS mean_income,
           sum(sum(wt)) OVER () AS total
    FROM subsidy_recipients
    GROUP BY band_order
)
SELECT bands.band_order,
       ['$1 - $4,999', '$5,000 - $9,999', '10,000 - $14,999', '$15,000 - $19,999', '$20,000 or more',
        'Unknown'][bands.band_order] AS inc_groups,
       population, monthly_subsidy, mean_income, population / total AS share,
       round_even(100 * population / total, 0)::INT || '%' AS share_text,
       benchmark_pct, (2 * round_even(benchmark_pct / 2, 0))::INT || '%' AS benchmark_text
FROM bands LEFT JOIN band_benchmark ON band_benchmark.band_order = bands.band_order
ORDER BY bands.band_order
