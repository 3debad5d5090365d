"""Rule tables used by the classifiers and validators.

Every table is ordered data; the column builders in this package turn them into
`when` chains, so a rule change is a data change.
"""

from __future__ import annotations

# Sectors a posting can be classified into.
SECTORS = [
    "it", "engineering", "construction", "legal", "healthcare", "finance", "education", "hr",
    "marketing", "real_estate", "administration", "science", "social_services", "transport",
    "customer_service", "creative", "sales", "manufacturing", "hospitality", "retail", "government",
]

# Seniority levels, and the values a saved search may filter on.
LEVELS = ["entry", "mid", "senior", "executive"]

# Location modes of a saved search.
WHERE_MODES = ["address", "state", "anywhere"]

# Radii (miles) an address search may use; anything else is invalid in address mode.
RADII = ["1", "5", "10", "25"]

# Alert levels of a saved search.
ALERT_LEVELS = ["off", "digest", "realtime"]

# Feed names as stored in jobs.source.
FEDERAL, AGGREGATOR, BOARD = "usajobs", "adzuna", "greenhouse"
SOURCES = [FEDERAL, AGGREGATOR, BOARD]

# US states and territories: lower-case full name -> two-letter code. The 50 states and
# the District of Columbia alphabetically, then the five territories. Table order breaks
# ties between equally long names.
STATE_NAME_TO_CODE = [
    ("alabama", "AL"), ("alaska", "AK"), ("arizona", "AZ"), ("arkansas", "AR"),
    ("california", "CA"), ("colorado", "CO"), ("connecticut", "CT"), ("delaware", "DE"),
    ("district of columbia", "DC"), ("florida", "FL"), ("georgia", "GA"),
    ("hawaii", "HI"), ("idaho", "ID"), ("illinois", "IL"), ("indiana", "IN"),
    ("iowa", "IA"), ("kansas", "KS"), ("kentucky", "KY"), ("louisiana", "LA"),
    ("maine", "ME"), ("maryland", "MD"), ("massachusetts", "MA"), ("michigan", "MI"),
    ("minnesota", "MN"), ("mississippi", "MS"), ("missouri", "MO"), ("montana", "MT"),
    ("nebraska", "NE"), ("nevada", "NV"), ("new hampshire", "NH"), ("new jersey", "NJ"),
    ("new mexico", "NM"), ("new york", "NY"), ("north carolina", "NC"),
    ("north dakota", "ND"), ("ohio", "OH"), ("oklahoma", "OK"), ("oregon", "OR"),
    ("pennsylvania", "PA"), ("rhode island", "RI"), ("south carolina", "SC"),
    ("south dakota", "SD"), ("tennessee", "TN"), ("texas", "TX"), ("utah", "UT"),
    ("vermont", "VT"), ("virginia", "VA"), ("washington", "WA"),
    ("west virginia", "WV"), ("wisconsin", "WI"), ("wyoming", "WY"),
    ("puerto rico", "PR"), ("guam", "GU"), ("u.s. virgin islands", "VI"),
    ("american samoa", "AS"), ("northern mariana islands", "MP"),
]
STATE_CODES = [code for _, code in STATE_NAME_TO_CODE]

# Occupational series code (zero-padded to 4) -> sector. Ordered; the first hit wins.
# A trailing '*' marks a prefix rule, otherwise the code must match exactly.
SERIES_RULES = [
    ("it", ["22*"]),
    ("construction", ["0810", "0828"]),
    ("engineering", ["08*"]),
    ("legal", ["0901", "0904", "0905"]),
    ("healthcare", ["0601", "0602", "0603", "0610", "0620", "0633", "0640", "0644", "0645",
                    "0647", "0648", "0649", "0660", "0671", "0680", "0699"]),
    ("finance", ["05*"]),
    ("education", ["17*"]),
    ("hr", ["02*"]),
    ("marketing", ["1083"]),
    ("real_estate", ["1170"]),
    ("administration", ["03*"]),
    ("science", ["04*", "13*", "14*", "1500"]),
    ("social_services", ["018*"]),
    ("transport", ["20*", "21*"]),
    ("customer_service", ["0962"]),
    ("creative", ["1001", "1015", "1020", "1060", "1071", "1082", "1084"]),
    ("sales", ["1101", "1102"]),
    ("manufacturing", ["4*", "1601"]),
    ("hospitality", ["1667", "7404"]),
    ("retail", ["1144", "2091"]),
]
SERIES_DEFAULT = "government"

# Aggregator category tag (lowered, stripped) -> sector, in the feed's own tag order.
# Unlisted tags fall to the default.
TAG_TO_SECTOR = [
    ("it-jobs", "it"),
    ("engineering-jobs", "engineering"),
    ("legal-jobs", "legal"),
    ("healthcare-nursing-jobs", "healthcare"),
    ("accounting-finance-jobs", "finance"),
    ("sales-jobs", "sales"),
    ("pr-advertising-marketing-jobs", "marketing"),
    ("hr-jobs", "hr"),
    ("teaching-jobs", "education"),
    ("trade-construction-jobs", "construction"),
    ("admin-jobs", "administration"),
    ("creative-design-jobs", "creative"),
    ("customer-services-jobs", "customer_service"),
    ("hospitality-catering-jobs", "hospitality"),
    ("manufacturing-jobs", "manufacturing"),
    ("property-jobs", "real_estate"),
    ("retail-jobs", "retail"),
    ("scientific-qa-jobs", "science"),
    ("social-work-jobs", "social_services"),
    ("logistics-warehouse-jobs", "transport"),
    ("travel-jobs", "hospitality"),
    ("energy-oil-gas-jobs", "engineering"),
    ("charity-voluntary-jobs", "social_services"),
    ("consultancy-jobs", "administration"),
    ("domestic-help-cleaning-jobs", "customer_service"),
    ("graduate-jobs", "administration"),
    ("part-time-jobs", "administration"),
    ("other-general-jobs", "administration"),
    ("unknown", "administration"),
]
TAG_DEFAULT = "administration"

# Board department text (lowered, not stripped) -> sector by substring. Ordered; first hit
# wins. Leading or trailing spaces inside a needle are significant.
DEPARTMENT_RULES = [
    ("engineering", ["engineering", "software", "infrastructure", "devops", "platform", "backend",
                     "frontend", "fullstack", "sre"]),
    ("it", ["information technology", " it ", "it ", "tech support", "systems", "security", "cyber"]),
    ("it", ["product"]),
    ("science", ["data", "analytics", "machine learning", "research", " ml ", " ai ", "science"]),
    ("creative", ["design", "creative", "brand", " ux", " ui"]),
    ("marketing", ["marketing", "growth", "communications", " pr "]),
    ("sales", ["sales", "business development", "account executive", "revenue"]),
    ("finance", ["finance", "accounting", "treasury"]),
    ("hr", ["people", "human resources", "talent", "recruit", " hr"]),
    ("legal", ["legal", "compliance"]),
    ("customer_service", ["customer", "support", "success"]),
    ("transport", ["operations", " ops", "logistics", "supply"]),
    ("education", ["education", "teaching", "training", "learning"]),
    ("healthcare", ["health", "medical", "clinical"]),
]
DEPARTMENT_DEFAULT = "administration"

# Federal title (upper-cased) -> level, tried after the executive-service markers and the
# pay grade. Ordered; first hit wins; default 'mid'.
GRADE_EXEC_MARKERS = [" SES", "(SES)", " ES-"]
GRADE_EXEC_SUFFIX = " ES"
GRADE_BOUNDS = [(7, "entry"), (12, "mid"), (14, "senior")]  # grade <= bound; above: executive
GRADE_KEYWORD_RULES = [
    ("entry", ["INTERN", "TRAINEE", "STUDENT", "JUNIOR", "ENTRY LEVEL"]),
    ("executive", ["DIRECTOR", "CHIEF", "EXECUTIVE", "VICE PRESIDENT"]),
    ("senior", ["SENIOR", "PRINCIPAL", "LEAD"]),
]

# Aggregator and board title (upper-cased) -> level by substring. Ordered; default 'mid'.
KEYWORD_LEVEL_RULES = [
    ("entry", ["INTERN", "TRAINEE", "STUDENT", "JUNIOR", "ENTRY LEVEL", "ENTRY-LEVEL", "GRADUATE",
               " JR "]),
    ("executive", ["DIRECTOR", "VP", "VICE PRESIDENT", "CHIEF ", "HEAD OF", "EXECUTIVE",
                   "PRESIDENT", " CEO", " CTO", " CFO", " COO"]),
    ("senior", ["SENIOR", "PRINCIPAL", "LEAD ", " SR ", " SR.", "STAFF "]),
]
LEVEL_DEFAULT = "mid"

# Remote markers searched in lower(title + ' ' + location_name).
BOARD_REMOTE_PHRASES = ["remote", "wfh", "work from home"]
AGGREGATOR_REMOTE_PHRASES = [
    "work from home", "wfh", "work-from-home", "fully remote", "100% remote", "100 % remote",
    "remote work", "remote position", "remote role", "remote job", "remote opportunity",
    "remote-first", "remote first", "work remotely", "working remotely", "telecommute",
    "telework", "telecommuting", "remote (us)", "remote, us", "remote, united states",
    "remote usa", "remote - us", "remote – us",
]

# Hourly federal pay is annualized with this many working hours.
HOURS_PER_YEAR = 2080.0

# Descriptions are cut to this many characters and marked with an ellipsis.
DESCRIPTION_LIMIT = 2000
ELLIPSIS = "…"

# Legal-form words removed from the end of an employer name before matching.
LEGAL_SUFFIX_PATTERN = r"\s+(inc\.?|corp\.?|llc|ltd\.?|llp|holdings?|group|co\.?|company)$"

# Country suffixes removed from watched place names before fetching by place.
COUNTRY_SUFFIX_PATTERN = r"(?iU),\s*(USA|United States|United States of America)\s*$"

# Link templates for employer logos and careers searches.
LOGO_URL_PREFIX = "https://www.google.com/s2/favicons?domain="
LOGO_URL_SUFFIX = "&sz=128"
SEARCH_URL_PREFIX = "https://www.google.com/search?q="

# Alert rows written for job matches carry this source type.
ALERT_SOURCE_TYPE = "pv_job"

# Miles to metres.
METRES_PER_MILE = 1609.344

# Feed paging: items per full page and page caps per pull.
FEDERAL_PAGE_SIZE = 500
FEDERAL_MAX_PAGES = 5
AGGREGATOR_PAGE_SIZE = 50
AGGREGATOR_MAX_PAGES_NATIONWIDE = 6
AGGREGATOR_MAX_PAGES_PLACE = 3

# Results per search and alerts per user feed.
RESULTS_PER_SEARCH = 50
FEED_LENGTH = 100
FRESH_DAYS = 3
