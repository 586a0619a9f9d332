-- The head of each kept unit.
-- uses: members
SELECT * FROM members WHERE kept AND payer_id IN ('Payer', 'Claimed Dependent')
