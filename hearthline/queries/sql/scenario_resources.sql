-- uses: outcomes
SELECT scenario, serial, pernum, spm_id, tax, resources::DOUBLE AS resources, poor, deep
FROM outcomes
