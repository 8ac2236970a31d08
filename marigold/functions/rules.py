"""Business rules of the retail data, kept as plain data.

Everything that is a fact about the business (which cities are served, how
categories roll up into divisions, which date layouts the source systems emit,
which defaults stand in for unknown dimension members) lives here so that the
column functions and jobs stay generic.
"""

# Cities the business serves, and the misspellings seen in customer files that
# are corrected to them (exact, case-sensitive text).
ALLOWED_CITIES = ("Bengaluru", "Hyderabad", "New Delhi")
CITY_SPELLING_FIXES = {
    "Bengaluruu": "Bengaluru",
    "Bengalore": "Bengaluru",
    "Hyderabadd": "Hyderabad",
    "Hyderbad": "Hyderabad",
    "NewDelhi": "New Delhi",
    "NewDheli": "New Delhi",
    "NewDelhee": "New Delhi",
}

# Cleaned product category -> business division; anything else is OTHER_DIVISION.
CATEGORY_DIVISIONS = {
    "Energy Bars": "Nutrition Bars",
    "Protein Bars": "Nutrition Bars",
    "Granola & Cereals": "Breakfast Foods",
    "Recovery Dairy": "Dairy & Recovery",
    "Healthy Snacks": "Healthy Snacks",
    "Electrolyte Mix": "Hydration & Electrolytes",
}
OTHER_DIVISION = "Other"

# The recurring misspelling of "Protein" in catalogue files (matched in any case).
PROTEIN_MISSPELLING = "(?i)protien"
PROTEIN = "Protein"

# Constant attributes of every customer of this business.
CUSTOMER_CONSTANTS = {"market": "India", "platform": "Sports Bar", "channel": "Acquisition"}

# Date layouts, tried in order, each with the whole-text shape it must have.
# The shapes do the cheap work: padded, unpadded, signed or trailing text
# never reaches the parser, and since the layouts differ in where their
# separators sit, at most one parse is attempted per value (a failed parse is
# costly). The month-name layout requires the capitalised English name.
_MONTH_NAMES = (
    "January|February|March|April|May|June|July|August|September|October|November|December"
)
ORDER_DATE_FORMATS = (
    ("yyyy/MM/dd", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"),
    ("dd-MM-yyyy", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"),
    ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
    ("MMMM dd, yyyy", r"^(?:" + _MONTH_NAMES + r") [0-9]{2}, [0-9]{4}\z"),
)
PRICE_MONTH_FORMATS = (
    ("yyyy/MM/dd", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"),
    ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    ("dd-MM-yyyy", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"),
)

# A leading weekday as order systems write it: optional white space, a
# capitalised three-letter stem, further lower-case letters, an optional dot,
# an optional comma and white space ("Tuesday, ", "Tue. ", "Tue, ").
WEEKDAY_PREFIX = r"^\s*(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun)[a-z]*\.?,?\s*"

# Stand-ins for members missing from a dimension when building the gold fact.
UNKNOWN_CUSTOMER_ID = "-1"
UNKNOWN_PRODUCT_ID = "UNKNOWN"
UNKNOWN_TEXT = "Unknown"
UNASSIGNED_TEXT = "Unassigned"
