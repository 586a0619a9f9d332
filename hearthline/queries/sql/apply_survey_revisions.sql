-- uses: revised_survey
SELECT serialno, sporder, revision_id, st, agep, sch, wkhp, pincp, wagp, pwgtp,
       list_reduce(list_value(*COLUMNS('^pwgtp[0-9]+$'))::BIGINT[], lambda a, b: a + b) AS replicate_sum
FROM revised_survey
