"""Word lists used by the corpus operators."""

# ISO 639-1 codes of closely related languages.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

# English numerals that can fill the number slot of a question.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Units (length, mass, volume, time, currency, etc.) that can fill the unit slot of a question.
UNITS = """
    mm cm m km millimeters centimeters meter meters metre metres kilometer kilometers kilometres
    inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros rupees yen
    degrees percent mph volts watts joules
""".split()

# English personal pronouns, which vary with the names in a question.
PRONOUNS = "he him his she her hers".split()

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = """
    alejandro alice ana andrea andreas anna anne antonio barbara bob camille carlos carmen charles
    claire daniel david elena elizabeth emily emma francisco françois george hans isabel isabelle
    jacques james jane javier jean jennifer jessica john josé joseph juan julia jürgen karen karl
    klaus laura linda louis lucía luis manuel maria maría marie mark martin mary michael michel
    miguel monika nathalie nicolas olivia patricia paul pedro peter petra philippe pierre richard
    robert sabine sarah sofía sophie stefan susan thomas ursula william wolfgang
""".split()
SURNAMES = """
    anderson becker bernard brown davis dubois durand fernández fischer garcia garcía gonzález
    hernández hoffmann jackson johnson jones laurent lee lefebvre leroy lópez martínez meyer miller
    moore moreau müller pérez petit rodríguez sánchez schmidt schneider schulz smith taylor thompson
    wagner weber williams wilson
""".split()

# Street name suffixes and major email providers.
STREET_TYPES = (
    "ave avenue blvd boulevard court drive lane place rd road st street way".split()
)
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton yahoo".split()

# Words that mark a capitalized phrase as an institution, a place or a work rather than a person.
IMPERSONAL_WORDS = """
    act association bank center chapter city college commons company corporation county department
    foundation hospital inc institute island lake license ltd ministry national public republic
    river school section society states the united university version
""".split()

# Context keywords that indicate each PII type, and those that indicate a non-PII code or title.
PERSONAL_CUES = {
    "email": "contact email mail mailto reach write".split(),
    "ip": "address client host ip login visitor".split(),
    "card": "amex card credit debit mastercard payment visa".split(),
    "phone": "call cell fax mobile phone tel telephone".split(),
    "ssn": "security social ssn taxpayer".split(),
    "iban": "account bank iban transfer".split(),
    "name": "dear dr frau herr madame monsieur mr mrs ms name named patient señor señora".split(),
    "address": "address deliver live lives resides ship".split(),
}
IMPERSONAL_CUES = (
    "build doi invoice isbn model order release serial sku tracking version".split()
)

# Substrings that identify a credential as a placeholder.
PLACEHOLDER_FRAGMENTS = """
    00000000 12345678 abcdefgh changeme dummy example placeholder redacted sample xxxxxx your
""".split()
