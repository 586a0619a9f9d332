-- The good lines of the raw CSV files, typed.
-- uses: csv_records
SELECT file_name, line_no, replicates, cells['serialno'] AS serialno, cells['sporder']::INT AS sporder,
       cells['st']::INT AS st, cells['agep']::INT AS agep, cells['mar']::INT AS mar, cells['marhw']::INT AS marhw,
       cells['sch']::INT AS sch, cells['schl']::INT AS schl, cells['dis']::INT AS dis, cells['deye']::INT AS deye,
       cells['wkhp']::INT AS wkhp, cells['pwgtp']::INT AS pwgtp, cells['pincp']::BIGINT AS pincp,
       cells['wagp']::BIGINT AS wagp, cells['semp']::BIGINT AS semp, cells['intp']::BIGINT AS intp,
       cells['ssp']::BIGINT AS ssp, cells['retp']::BIGINT AS retp, cells['ssip']::BIGINT AS ssip,
       cells['pap']::BIGINT AS pap
FROM csv_records
WHERE status = 'ok'
