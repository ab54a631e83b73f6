"""Vocabulary for the Cambodian job market, used by default when no rule table is provided."""

from jobloom.vocabulary import Rule, Vocabulary, build_substring_rules

# Job categories and their matching substrings, in order of precedence. Leading and trailing spaces are significant.
CATEGORIES = {
    "Information Technology": (
        "software",
        "developer",
        "data",
        "it ",
        "network",
        "system",
        "programmer",
        "helpdesk",
    ),
    "Accounting / Finance": (
        "accountant",
        "account officer",
        "account receivable",
        "finance",
        "financial",
        "tax",
        "audit",
        "bookkeeper",
    ),
    "Banking / Finance": ("bank", "teller", "credit", "loan", "microfinance", "risk"),
    "Sales / Marketing": (
        "sales",
        "marketing",
        "business development",
        "digital marketing",
    ),
    "Customer Service": ("customer service", "call center", "support representative"),
    "Human Resources": ("human resources", "hr ", "recruit", "payroll"),
    "Administration": ("admin", "assistant", "secretary", "office"),
    "Operations": ("operation", "supervisor", "branch manager"),
    "Logistics / Supply Chain": (
        "logistics",
        "warehouse",
        "supply chain",
        "delivery",
        "procurement",
    ),
    "Education / Training": ("teacher", "trainer", "training", "education", "lecturer"),
    "Hospitality / Tourism": (
        "hotel",
        "restaurant",
        "tourism",
        "front office",
        "guest",
    ),
    "Creative / Design": ("designer", "graphic", "creative", "media", "video"),
    "NGO / Development": (
        "ngo",
        "development",
        "project coordinator",
        "monitoring",
        "evaluation",
    ),
    "Healthcare": ("medical", "nurse", "health", "doctor", "pharmacy"),
    "Manufacturing": ("factory", "manufacturing", "production", "quality control"),
    "Legal / Compliance": ("legal", "compliance", "law", "contract"),
    "Business Administration": (
        "executive assistant",
        "management",
        "business administration",
    ),
}

# Provinces and their aliases: alternative spellings, districts and towns.
LOCATIONS = {
    "Phnom Penh": (
        "phnom penh",
        "phnum penh",
        "pp",
        "ppsez",
        "sen sok",
        "toul kork",
        "chamkarmon",
        "mean chey",
        "chbar ampov",
        "daun penh",
        "prampi makara",
        "boeng keng kang",
        "bkk",
        "chroy changvar",
        "russey keo",
        "prek pnov",
        "dangkao",
        "kamboul",
        "porsenchey",
    ),
    "Sihanoukville": ("sihanoukville", "sihanouk ville", "preah sihanouk", "sihanouk"),
    "Siem Reap": ("siem reap", "siemreap"),
    "Banteay Meanchey": ("banteay meanchey", "poipet", "sisophon"),
    "Battambang": ("battambang",),
    "Kampong Cham": ("kampong cham",),
    "Kampong Chhnang": ("kampong chhnang",),
    "Kampong Speu": ("kampong speu",),
    "Kampong Thom": ("kampong thom",),
    "Kampot": ("kampot",),
    "Kandal": ("kandal", "takhmao", "preaek hour"),
    "Kep": ("kep",),
    "Koh Kong": ("koh kong",),
    "Kratie": ("kratie",),
    "Mondulkiri": ("mondulkiri", "mondul kiri"),
    "Oddar Meanchey": ("oddar meanchey", "oudor meanchey", "otdar meanchey"),
    "Pailin": ("pailin",),
    "Preah Vihear": ("preah vihear",),
    "Prey Veng": ("prey veng",),
    "Pursat": ("pursat",),
    "Ratanakiri": ("ratanakiri", "rotanakiri"),
    "Stung Treng": ("stung treng",),
    "Svay Rieng": ("svay rieng",),
    "Takeo": ("takeo",),
    "Tbong Khmum": ("tbong khmum", "tboung khmum"),
}

# Skills and their keywords. This order determines each job's skill list order and the ids in a new dimension table.
SKILLS = {
    "Communication": ("communication", "presentation", "present", "stakeholder"),
    "English": ("english",),
    "Khmer": ("khmer",),
    "Microsoft Office": ("microsoft office", "ms office", "word", "powerpoint"),
    "Excel": ("excel", "spreadsheet"),
    "Customer Service": ("customer service", "customer support", "guest service"),
    "Sales": ("sales", "lead generation", "business development"),
    "Digital Marketing": (
        "digital marketing",
        "social media",
        "google analytics",
        "seo",
    ),
    "Accounting": ("accounting", "bookkeeping", "tax", "monthly closing"),
    "Finance": ("finance", "financial", "budget"),
    "QuickBooks": ("quickbooks",),
    "CRM": ("crm",),
    "Leadership": ("leadership", "team supervision", "supervis", "management"),
    "Problem Solving": ("problem solving", "troubleshooting"),
    "Project Management": (
        "project management",
        "project planning",
        "project coordinator",
    ),
    "Procurement": ("procurement", "purchase order", "vendor sourcing"),
    "Logistics": ("logistics", "shipment", "warehouse", "inventory"),
    "Teaching": ("teaching", "teacher", "lesson planning", "classroom"),
    "Graphic Design": ("graphic design", "designer", "photoshop", "illustrator"),
    "Adobe Photoshop": ("photoshop",),
    "Adobe Illustrator": ("illustrator",),
    "Reporting": ("reporting", "reports", "report writing"),
    "Data Collection": ("data collection", "survey", "monitoring data"),
    "Python": ("python",),
    "SQL": ("sql", "query", "queries"),
    "Power BI": ("power bi", "powerbi"),
    "Tableau": ("tableau",),
    "Statistics": ("statistics", "statistical"),
    "Data Visualization": (
        "data visualization",
        "data visualisation",
        "dashboard",
        "dashboards",
    ),
    "Data Cleaning": ("data cleaning", "clean data", "clean datasets"),
    "Machine Learning": ("machine learning", "ml"),
    "Git": ("git", "github", "gitlab"),
    "JavaScript": ("javascript", "js"),
    "API Development": ("api", "apis"),
    "Network Support": ("network", "windows", "microsoft 365", "hardware"),
}

# Match mode overrides for skill terms. All other terms use whole-word matching.
SKILL_MATCH_MODES = {"supervis": "prefix", "power bi": "joined"}

# Denylist of location substrings that mark a job posting as foreign.
FOREIGN_LOCATIONS = (
    "united states",
    "remote, us",
    " ny,",
    " ca,",
    " tx,",
    " fl,",
    " nj,",
    " nc,",
    " minnesota",
    "california",
    "new york",
    "chicago",
    "houston",
    "milwaukee",
    "rochester",
)

# Allowlist of location substrings. Postings from global job boards must match at least one.
DOMESTIC_LOCATIONS = (
    "cambodia",
    "phnom penh",
    "siem reap",
    "battambang",
    "sihanouk",
    "kampot",
    "kandal",
    "takeo",
    "kampong",
    "remote, cambodia",
)

VOCABULARY = Vocabulary(
    category=build_substring_rules(CATEGORIES),
    place=build_substring_rules(LOCATIONS),
    skill=tuple(
        Rule(term, skill, SKILL_MATCH_MODES.get(term, "word"))
        for skill, terms in SKILLS.items()
        for term in terms
    ),
    location_deny=build_substring_rules({"deny": FOREIGN_LOCATIONS}),
    location_allow=build_substring_rules({"allow": DOMESTIC_LOCATIONS}),
)
