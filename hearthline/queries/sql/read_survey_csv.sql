-- uses: csv_records, csv_persons
SELECT file_name, status, serialno, sporder, st, agep, mar, schl, wkhp, pincp, wagp, semp, pwgtp,
       list_sum(csv_persons.replicates)::BIGINT AS replicate_sum
FROM csv_records LEFT JOIN csv_persons USING (file_name, line_no)
