"""Rule data for the labelling expressions.

Every list is ordered: when several rules could match a code, the first listed rule wins (not the longest
prefix). The values are fixed by the study protocol and are stated here as plain text.
"""

from __future__ import annotations

# Text that stands for a missing value in the extracts, compared after trimming.
MISSING_MARKERS = ["_", "DATO NON APPLICABILE", "", "NA", "N/A"]

# Patient id that the extracts use when the real id is unknown: "MB-" followed by 64 zeros.
PLACEHOLDER_PATIENT_ID = "MB-" + "0" * 64

# Disposition codes that mean the patient was admitted.
ADMISSION_CODES = ["2", "3", "4"]

# ICD-10 intent, read from the character after the first X of a poisoning code.
INTENT_BY_CHARACTER = {
    "1": "Accidental (unintentional)",
    "2": "Intentional self-harm",
    "3": "Assault",
    "4": "Undetermined",
    "5": "Adverse effect",
    "6": "Underdosing",
}
# Intents left out of the basic case definition unless adverse effects are asked for.
ADVERSE_INTENT_CHARACTERS = ["5", "6"]

# Basic poisoning classes: (class, ICD-10 prefixes) in order; unmatched cases are "other".
BASIC_ICD10_CLASSES = [
    ("benzodiazepine", ["T424"]),
    ("sedative_hypnotic", ["T426"]),
    ("opioid", ["T40"]),
    ("antidepressant", ["T430", "T431", "T432"]),
    ("stimulant", ["T436"]),
    ("other_psychotropic", ["T43"]),
]
# Basic poisoning classes: (class, ICD-9 prefixes) in order; unmatched cases are "other".
BASIC_ICD9_CLASSES = [
    ("benzodiazepine", ["9694"]),
    ("opioid", ["9650", "9651"]),
    ("stimulant", ["9697", "970"]),
    ("antidepressant", ["9690"]),
    ("sedative_hypnotic", ["967"]),
]
BASIC_FALLBACK_CLASS = "other"

# Drug groups of ICD-9 poisoning codes: (group, prefixes) in order; other codes have none.
ICD9_GROUPS = [
    ("Analgesics", ["9650", "9651"]),
    ("CNS stimulants", ["9697"]),
    ("Antibiotics", ["960"]),
    ("Other anti-infectives", ["961"]),
    ("Hormones", ["962"]),
    ("Systemic agents", ["963"]),
    ("Blood agents", ["964"]),
    ("Analgesics (including opioids)", ["965"]),
    ("Anticonvulsants", ["966"]),
    ("Sedatives and hypnotics", ["967"]),
    ("CNS depressants and anesthetics", ["968"]),
    ("Psychotropic agents", ["969"]),
    ("CNS stimulants", ["970"]),
    ("Autonomic drugs", ["971"]),
    ("Cardiovascular agents", ["972"]),
    ("GI agents", ["973"]),
    ("Metabolic drugs", ["974"]),
    ("Muscle agents", ["975"]),
    ("Dermatological agents", ["976"]),
    ("Other drugs", ["977"]),
    ("Bacterial vaccines", ["978"]),
    ("Other biologicals", ["979"]),
]

# Detailed poisoning classes: (class, ICD-10 prefixes, ICD-9 prefixes) in order.
DETAILED_CLASSES = [
    ("Benzodiazepines", ["T424"], ["9694"]),
    ("Other sedatives/hypnotics", ["T423", "T426", "T427"], ["967"]),
    ("Opioids", ["T400", "T401", "T402", "T403", "T404", "T406"], ["9650", "9651", "9652"]),
    ("Antidepressants", ["T430", "T431", "T432"], ["9690", "9691"]),
    ("Antipsychotics", ["T433", "T434", "T435"], ["9693"]),
    ("Stimulants", ["T436"], ["9697", "970"]),
    ("Cocaine", ["T405"], []),
    ("Cannabis", ["T407"], []),
    ("Hallucinogens", ["T408"], []),
    ("Anticonvulsants", ["T420", "T421", "T422", "T425"], ["966"]),
    ("Analgesics (non-opioid)", ["T390", "T391", "T392", "T393", "T394"], ["965"]),
    ("Cardiovascular drugs", ["T46"], ["972"]),
    ("Antihistamines", ["T450"], []),
    ("Insulin/antidiabetics", ["T383"], []),
]
DETAILED_FALLBACK_CLASS = "Other/unspecified"

# Mental-health classes: (class, ICD-10 prefixes, ICD-9 prefixes) in order. All ICD-9 codes under 296 count as
# depression, bipolar disorder included.
MENTAL_HEALTH_CLASSES = [
    ("Depression", ["F32", "F33", "F341"], ["296", "3004", "311"]),
    ("Anxiety disorders", ["F40", "F41"], ["3000", "3001", "3002", "3003"]),
    ("Adjustment disorders", ["F43"], ["309"]),
    ("Bipolar disorder", ["F30", "F31"], []),
    ("Schizophrenia spectrum", ["F20", "F21", "F22", "F23", "F24", "F25", "F28", "F29"], ["295", "297", "298"]),
    ("Eating disorders", ["F50"], ["3071", "30750", "30751", "30752", "30753", "30754", "30759"]),
    ("Personality disorders", ["F60", "F61"], ["301"]),
    ("Substance use disorders", ["F10", "F11", "F12", "F13", "F14", "F15", "F16", "F17", "F18", "F19"],
     ["303", "304", "305"]),
    ("ADHD", ["F90"], ["3140"]),
    ("Self-harm ideation", ["R45851"], []),
    ("Other mood disorders", ["F34", "F38", "F39"], []),
]
MENTAL_HEALTH_FALLBACK_CLASS = "Other mental health"

# Exact ATC codes per drug class, in class order (63 codes).
ATC_EXACT_CODES = [
    ("benzodiazepine", [
        "N05BA01", "N05BA02", "N05BA04", "N05BA05", "N05BA06", "N05BA08", "N05BA09", "N05BA10",
        "N05BA11", "N05BA12", "N05BA18", "N05BA21", "N05BA22", "N05BA23",
        "N05CD01", "N05CD02", "N05CD03", "N05CD04", "N05CD05", "N05CD06", "N05CD07", "N05CD08",
        "N05CD09", "N05CD11", "N05CD12", "N05CD13",
    ]),
    ("z_drug", ["N05CF01", "N05CF02", "N05CF03", "N05CF04"]),
    ("opioid", [
        "N02AA01", "N02AA03", "N02AA05", "N02AA55", "N02AB02", "N02AB03", "N02AE01", "N02AX02",
        "N02AX52", "N07BC01", "N07BC02", "N07BC51",
    ]),
    ("antidepressant", [
        "N06AA04", "N06AA09", "N06AA10", "N06AA21", "N06AB03", "N06AB04", "N06AB05", "N06AB06",
        "N06AB08", "N06AB10", "N06AX05", "N06AX11", "N06AX12", "N06AX16", "N06AX21",
    ]),
    ("stimulant", ["N06BA01", "N06BA02", "N06BA04", "N06BA07", "N06BA09", "N06BA12"]),
]

# Pharmacological group of an exactly listed code: (class, code prefix or "" for any, group) in order.
ATC_EXACT_GROUPS = [
    ("benzodiazepine", "N05BA", "Anxiolytics"),
    ("benzodiazepine", "", "Hypnotics and sedatives"),
    ("z_drug", "", "Hypnotics and sedatives"),
    ("opioid", "", "Opioid analgesics"),
    ("antidepressant", "", "Antidepressants"),
    ("stimulant", "", "Psychostimulants"),
]

# Psychotropic groups for codes outside the exact lists: (prefix, group) in order.
ATC_PSYCHOTROPIC_GROUPS = [
    ("N05A", "Antipsychotics"),
    ("N05B", "Anxiolytics"),
    ("N05C", "Hypnotics and sedatives"),
    ("N06A", "Antidepressants"),
    ("N06B", "Psychostimulants"),
    ("N06C", "Psycholeptics and psychoanaleptics in combination"),
    ("N06D", "Anti-dementia drugs"),
    ("N07B", "Drugs used in addictive disorders"),
]

# Prefixes that make an uncleaned code psychotropic in the enrichment of dispensings.
ATC_PSYCHOTROPIC_PREFIXES = ["N05", "N06", "N07B"]

# Class by configured ATC prefix: (class, prefixes). The prefixes do not overlap.
ATC_PREFIX_CLASSES = [
    ("benzodiazepine", ["N05BA", "N05CD"]),
    ("z_drug", ["N05CF"]),
    ("opioid", ["N02A"]),
    ("antidepressant", ["N06A"]),
    ("stimulant", ["N06BA"]),
    ("antipsychotic", ["N05A"]),
]

# Drug classes reported in the rate matrix, in column order.
PRIMARY_DRUG_CLASSES = ["benzodiazepine", "z_drug", "opioid", "antidepressant", "antipsychotic", "stimulant"]

# Values of the lookup's city column that mean "no city" (compared after trimming; "nan" in any case).
NO_CITY_VALUES = ["", "No City", "No City/Citta", "None"]

# Age bands, inclusive: (label, lowest age, highest age).
AGE_BANDS = [("0-17", 0, 17), ("18-34", 18, 34), ("35-54", 35, 54), ("55-74", 55, 74), ("75+", 75, 150)]
UNKNOWN_AGE_GROUP = "Unknown"
