SELECT DISTINCT * FROM spm_person WHERE st = 42
