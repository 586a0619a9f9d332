-- Every member under every reform, with their baseline flags.
-- uses: outcomes
SELECT reform.*, base.poor AS base_poor, base.deep AS base_deep
FROM outcomes reform JOIN outcomes base USING (serial, pernum)
WHERE base.scenario = 'baseline' AND reform.scenario <> 'baseline'
