-- Persons with their role, and whether their unit is kept.
-- uses: roles, screen_tax_units
SELECT roles.*, status = 'kept' AS kept
FROM roles JOIN screen_tax_units USING (taxid)
