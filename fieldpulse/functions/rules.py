"""Rule tables: personal-data keywords, text-scan patterns, roles and grants.

These values define the results (a keyword's position decides which one wins), so they
are kept here, in their natural order, as plain data.
"""

from __future__ import annotations

# Personal-data keywords for column names and cell values, in match priority order.
PII_KEYWORDS = (
    "name", "names", "firstname", "lastname", "surname", "id", "national_id", "passport",
    "beneficiary_id", "phone", "mobile", "telephone", "contact", "email", "address",
    "location", "gps", "coordinates", "lat", "lon", "latitude", "longitude", "age", "dob",
    "date_of_birth", "birthdate", "gender", "sex", "ethnicity", "religion", "nationality",
    "income", "salary", "bank", "financial", "health", "medical", "diagnosis", "disability",
    "refugee", "idp", "asylum", "status", "village", "household", "hh_id", "camp",
)

# Keywords rated High risk; everything not High or Medium is Low.
PII_HIGH = (
    "national_id", "passport", "phone", "mobile", "email", "gps", "coordinates", "lat", "lon",
    "health", "medical", "diagnosis", "income", "bank", "refugee", "asylum", "religion",
    "ethnicity",
)

# Keywords rated Medium risk.
PII_MEDIUM = (
    "name", "names", "firstname", "lastname", "surname", "address", "village", "household",
    "hh_id", "camp", "age", "dob", "date_of_birth", "disability", "status",
)

# Handling advice per risk level (our own wording).
PII_ADVICE = {
    "High": "Remove, pseudonymise or encrypt this column before sharing; restrict access to named staff.",
    "Medium": "Share only aggregated or masked values; check that this column is needed.",
    "Low": "Keep under standard access control and review before external release.",
}


def pii_risk(keyword: str) -> str:
    if keyword in PII_HIGH:
        return "High"
    if keyword in PII_MEDIUM:
        return "Medium"
    return "Low"


# Personal data in free text: rule name and Java pattern (case ignored, Unicode classes).
SENSITIVE_TEXT_RULES = (
    ("email", r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b"),
    ("phone", r"\b\+?[\d\s-]{10,15}\b"),
    ("password", r"password"),
    ("token", r"token\s*="),
    ("api_key", r"api[_-]?key"),
)

# Hard-coded secrets: rule name and Java pattern (case-sensitive, Unicode white space).
SECRET_RULES = (
    ("api_key", r"""API_KEY\s*=\s*["'][^"']+["']"""),
    ("password", r"""PASSWORD\s*=\s*["'][^"']+["']"""),
    ("secret", r"""SECRET\s*=\s*["'][^"']+["']"""),
    ("token", r"""token\s*=\s*["'][a-zA-Z0-9]{20,}["']"""),
)

# Risky code, per family in priority order: (family, severity, [(rule, Java pattern)]).
RISKY_RULES = (
    (
        "sql",
        "critical",
        (
            ("fstring_sql", r"""cursor\.execute\(f["'].*\{"""),
            ("concatenated_sql", r"""cursor\.execute\(["'].*\+.*\+"""),
        ),
    ),
    ("xss", "medium", (("unsafe_html", r"unsafe_allow_html=True"),)),
)

# Document sources that hold copies of third-party code and are not scanned for risky code.
SKIPPED_SOURCES = ("venv", "__pycache__")

# Role names by role id.
ROLE_NAMES = {
    1: "Admin",
    2: "Staff/Manager",
    3: "Moderator",
    4: "Programme Manager",
    5: "M&E Officer",
    6: "Standard User",
    7: "Donor",
}

DEFAULT_ROLE = "Standard User"

# Actions that need a permission.
PERMISSIONS = (
    "data_input", "data_quality", "analysis", "risk_prediction", "dashboard", "ai_report",
    "logframe", "data_responsibility", "user_management", "settings", "audit_view", "hdx",
    "three_w", "budget",
)

# Permissions each role grants (Admin grants every permission).
ROLE_GRANTS = {
    "Admin": PERMISSIONS,
    "Staff/Manager": (
        "data_input", "data_quality", "analysis", "dashboard", "ai_report", "logframe", "hdx",
        "three_w", "budget", "settings",
    ),
    "Moderator": ("data_quality", "analysis", "dashboard", "ai_report", "logframe", "audit_view"),
    "Programme Manager": (
        "data_input", "data_quality", "analysis", "risk_prediction", "dashboard", "ai_report",
        "logframe", "hdx", "three_w", "budget",
    ),
    "M&E Officer": ("data_input", "data_quality", "analysis", "logframe", "hdx", "three_w"),
    "Standard User": ("data_input", "data_quality", "analysis", "dashboard", "ai_report"),
    "Donor": ("dashboard", "ai_report"),
}

# Sliding-window request limits per endpoint kind: (max requests, window in seconds).
RATE_LIMITS = {
    "api": (100, 60),
    "upload": (10, 300),
    "auth": (5, 900),
}

# Extensions an upload may have.
UPLOAD_EXTENSIONS = ("csv", "xlsx", "xls")

# Resource formats that load as tables (compared upper-cased).
LOADABLE_FORMATS = ("CSV", "XLSX", "XLS")
