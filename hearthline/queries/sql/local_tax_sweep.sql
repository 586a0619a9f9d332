-- uses: outcomes
WITH swept AS (
    SELECT *, unnest(range(11))::INT AS tax_pct FROM outcomes WHERE scenario = 'baseline'
), flagged AS (
    SELECT *, resources - cash_income * tax_pct * 0.01 < threshold AS taxed_poor FROM swept
)
SELECT st, tax_pct, count(*) FILTER (taxed_poor) AS n_poor,
       sum(if(taxed_poor, perwt, 0)) / sum(perwt) AS poverty_rate,
       sum(if(taxed_poor AND poor = 0, perwt, 0)) AS newly_poor
FROM flagged
GROUP BY st, tax_pct
