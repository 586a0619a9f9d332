-- uses: placed
SELECT serial, pernum, taxsize, dependent_flag, pop_flag, mom_flag, subfam, provisional_taxid AS taxid
FROM placed
