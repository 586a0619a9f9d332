-- uses: roles
SELECT serial, pernum, taxid, payer_no::INT AS payer_no, n_payers, relate, mar
FROM roles
WHERE payer_id IS NULL
