-- The relationship file with new serials, in the old order, that no two states share.
-- uses: household_states
SELECT ipums_person.* REPLACE (dense_rank() OVER (ORDER BY home, serial) AS serial), home
FROM ipums_person JOIN household_states ON survey_year = left(cbserial, 4) AND household_no = right(cbserial, 7)
