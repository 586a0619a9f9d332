-- uses: subsidy_recipients
SELECT band_order, sum(wt) AS population,
       (SELECT sum(wt * spm_caphousesub) / sum(wt) / 12 FROM subsidy_recipients) AS monthly_subsidy,
       (SELECT if(count(spm_totval) = count(*), sum(wt * spm_totval) / sum(wt), NULL)
        FROM subsidy_recipients) AS mean_income,
       sum(wt) / (SELECT sum(wt) FROM subsidy_recipients) AS share
FROM subsidy_recipients
GROUP BY band_order
