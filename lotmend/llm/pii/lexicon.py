"""Word lists used as features for PII detection. All entries are lowercase."""

# Honorifics that precede a name, in English, German, French and Spanish.
TITLES = (
    "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sr sra".split()
)

# Common given names that are not also everyday words.
GIVEN_NAMES = """
    adam ahmed alejandro alexander alice amanda amelia ana andrea andreas andrew angela anna anne
    anthony antonio barbara betty bob brian camille carlos carmen carol charles charlotte chloe
    christopher claire claudia daniel david deborah diego dmitri donald dorothy edward elena
    elizabeth emily emma eric fatima francisco françois george hans helen henry hiroshi isabel
    isabelle ivan jacques james jane jason javier jean jeffrey jennifer jessica john jorge josé
    joseph joshua juan julia julie jürgen karen katharina kenneth kevin klaus laura linda lisa
    lucas lucía luis manuel margaret maria maría marie martin mary matthew melissa michael michelle
    miguel mohammed monika nancy natalia nicolas olga oliver olivia omar pablo patricia paul pedro
    peter petra philippe pierre priya rachel rebecca richard robert ryan sabine samuel sandra sara
    sarah sofia sophie stefan stephanie stephen steven susan thomas timothy ursula william wolfgang
""".split()

# Street types that follow or precede the street name.
STREET_SUFFIXES = (
    "street st avenue ave road rd lane drive boulevard blvd court way".split()
)
STREET_PREFIXES = "rue calle avenida".split()

MONTHS = (
    "january february march april may june july august september october november december"
).split()

TOP_LEVEL_DOMAINS = "com org net edu gov io info".split()

# The model treats words in the same class as interchangeable.
WORD_CLASSES = {
    "title": TITLES,
    "given": GIVEN_NAMES,
    "street": STREET_SUFFIXES,
    "street_prefix": STREET_PREFIXES,
    "month": MONTHS,
    "domain": TOP_LEVEL_DOMAINS,
    "at": ["at"],
    "dot": ["dot"],
}

# Context words that indicate the kind of value that follows. "number_cue" indicates a non-PII number.
CONTEXT_CUES = {
    "name_cue": "name dear signed sincerely regards attn".split(),
    "phone_cue": "phone telephone tel mobile fax call telefon téléphone teléfono".split(),
    "birth_cue": "born birth birthday dob geboren née nacimiento".split(),
    "ssn_cue": "ssn security".split(),
    "number_cue": "version release build order invoice isbn serial section tracking".split(),
}
