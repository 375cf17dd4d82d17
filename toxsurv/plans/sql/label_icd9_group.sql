SELECT patient_id, year_month, diagnosis_code_primary,
  CASE WHEN regexp_matches(c, '^965[01]') THEN 'Analgesics' WHEN starts_with(c, '9697') THEN 'CNS stimulants' ELSE
    CASE substr(c, 1, 3) WHEN '960' THEN 'Antibiotics' WHEN '961' THEN 'Other anti-infectives' WHEN '962' THEN 'Hormones'
      WHEN '963' THEN 'Systemic agents' WHEN '964' THEN 'Blood agents' WHEN '965' THEN 'Analgesics (including opioids)'
      WHEN '966' THEN 'Anticonvulsants' WHEN '967' THEN 'Sedatives and hypnotics'
      WHEN '968' THEN 'CNS depressants and anesthetics' WHEN '969' THEN 'Psychotropic agents' WHEN '970' THEN 'CNS stimulants'
      WHEN '971' THEN 'Autonomic drugs' WHEN '972' THEN 'Cardiovascular agents' WHEN '973' THEN 'GI agents'
      WHEN '974' THEN 'Metabolic drugs' WHEN '975' THEN 'Muscle agents' WHEN '976' THEN 'Dermatological agents'
      WHEN '977' THEN 'Other drugs' WHEN '978' THEN 'Bacterial vaccines' WHEN '979' THEN 'Other biologicals' END END AS group_name
FROM (SELECT *, replace(replace(diagnosis_code_primary, '.', ''), ' ', '') AS c FROM ed_visits)
