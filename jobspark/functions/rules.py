"""Rule tables used by validation and enrichment.

Every list here is data: callers may pass their own lists to the operators
that use them. The values below are the project's published rules and must
stay exactly as written for results to match; patterns are Python-style
regular expressions that Spark evaluates with Java's engine, so the operators
prefix them with ``(?iU)`` (case-insensitive, Unicode character classes).
"""

from __future__ import annotations

# Skills searched in the lower-cased title plus description: display name and
# its patterns, in the order of the published skill dictionary.
SKILLS: list[tuple[str, list[str]]] = [
    ("Python", [r"\bpython\b"]),
    ("Java", [r"\bjava\b(?!\s*script)"]),
    ("JavaScript", [r"\bjavascript\b", r"\bjs\b"]),
    ("TypeScript", [r"\btypescript\b", r"\bts\b(?:\s+/|\b)"]),
    ("Go", [r"\bgolang\b", r"\bgo\b(?:\s+(?:lang|programming|developer|engineer))"]),
    ("Rust", [r"\brust\b"]),
    ("C++", [r"\bc\+\+\b", r"\bcpp\b"]),
    ("C#", [r"\bc#\b", r"\bcsharp\b", r"\bc\s*sharp\b"]),
    ("Ruby", [r"\bruby\b"]),
    ("PHP", [r"\bphp\b"]),
    ("Swift", [r"\bswift\b"]),
    ("Kotlin", [r"\bkotlin\b"]),
    ("Scala", [r"\bscala\b"]),
    ("R", [r"\br\b(?:\s+(?:programming|language|studio))"]),
    ("Perl", [r"\bperl\b"]),
    ("Elixir", [r"\belixir\b"]),
    ("Haskell", [r"\bhaskell\b"]),
    ("Lua", [r"\blua\b"]),
    ("Dart", [r"\bdart\b"]),
    ("Objective-C", [r"\bobjective[\s-]?c\b"]),
    ("React", [r"\breact(?:\.?js)?\b"]),
    ("Angular", [r"\bangular\b"]),
    ("Vue", [r"\bvue(?:\.?js)?\b"]),
    ("Next.js", [r"\bnext\.?js\b"]),
    ("Node.js", [r"\bnode\.?js\b", r"\bnode\b"]),
    ("Express", [r"\bexpress(?:\.?js)?\b"]),
    ("Django", [r"\bdjango\b"]),
    ("Flask", [r"\bflask\b"]),
    ("FastAPI", [r"\bfastapi\b"]),
    ("Spring", [r"\bspring\s*boot\b", r"\bspring\b(?:\s+framework)?"]),
    ("Rails", [r"\brails\b", r"\bruby on rails\b"]),
    ("Laravel", [r"\blaravel\b"]),
    (".NET", [r"\b\.net\b", r"\bdotnet\b", r"\basp\.net\b"]),
    ("GraphQL", [r"\bgraphql\b"]),
    ("AWS", [r"\baws\b", r"\bamazon web services\b"]),
    ("GCP", [r"\bgcp\b", r"\bgoogle cloud\b"]),
    ("Azure", [r"\bazure\b", r"\bmicrosoft azure\b"]),
    ("Databricks", [r"\bdatabricks\b"]),
    ("Snowflake", [r"\bsnowflake\b"]),
    ("BigQuery", [r"\bbigquery\b", r"\bbig query\b"]),
    ("Redshift", [r"\bredshift\b"]),
    ("Spark", [r"\bspark\b", r"\bpyspark\b", r"\bapache spark\b"]),
    ("Airflow", [r"\bairflow\b"]),
    ("dbt", [r"\bdbt\b"]),
    ("Kafka", [r"\bkafka\b"]),
    ("Flink", [r"\bflink\b"]),
    ("Hadoop", [r"\bhadoop\b"]),
    ("TensorFlow", [r"\btensorflow\b"]),
    ("PyTorch", [r"\bpytorch\b"]),
    ("scikit-learn", [r"\bscikit[\s-]?learn\b", r"\bsklearn\b"]),
    ("Pandas", [r"\bpandas\b"]),
    ("NumPy", [r"\bnumpy\b"]),
    ("LLM", [r"\bllm(?:s)?\b", r"\blarge language model\b"]),
    ("NLP", [r"\bnlp\b", r"\bnatural language processing\b"]),
    ("Computer Vision", [r"\bcomputer vision\b", r"\bcv\b(?:\s+(?:model|pipeline))"]),
    ("SQL", [r"\bsql\b"]),
    ("PostgreSQL", [r"\bpostgres(?:ql)?\b"]),
    ("MySQL", [r"\bmysql\b"]),
    ("MongoDB", [r"\bmongodb?\b"]),
    ("Redis", [r"\bredis\b"]),
    ("Elasticsearch", [r"\belasticsearch\b", r"\belastic\b"]),
    ("DynamoDB", [r"\bdynamodb\b"]),
    ("Cassandra", [r"\bcassandra\b"]),
    ("Neo4j", [r"\bneo4j\b"]),
    ("Docker", [r"\bdocker\b"]),
    ("Kubernetes", [r"\bkubernetes\b", r"\bk8s\b"]),
    ("Terraform", [r"\bterraform\b"]),
    ("Ansible", [r"\bansible\b"]),
    ("Jenkins", [r"\bjenkins\b"]),
    ("CI/CD", [r"\bci\s*/?\s*cd\b"]),
    ("Git", [r"\bgit\b(?!hub)"]),
    ("GitHub Actions", [r"\bgithub actions\b"]),
    ("ArgoCD", [r"\bargocd\b", r"\bargo\s*cd\b"]),
    ("Prometheus", [r"\bprometheus\b"]),
    ("Grafana", [r"\bgrafana\b"]),
    ("Datadog", [r"\bdatadog\b"]),
    ("Splunk", [r"\bsplunk\b"]),
    ("iOS", [r"\bios\b"]),
    ("Android", [r"\bandroid\b"]),
    ("React Native", [r"\breact native\b"]),
    ("Flutter", [r"\bflutter\b"]),
    ("Linux", [r"\blinux\b"]),
    ("REST API", [r"\brest\s*(?:ful)?\s*api\b"]),
    ("gRPC", [r"\bgrpc\b"]),
    ("RabbitMQ", [r"\brabbitmq\b"]),
    ("Figma", [r"\bfigma\b"]),
    ("Tableau", [r"\btableau\b"]),
    ("Power BI", [r"\bpower\s*bi\b"]),
    ("Looker", [r"\blooker\b"]),
]

# Data and cloud platforms counted in the description: name and patterns.
# A platform's count is the sum over its patterns.
PLATFORMS: list[tuple[str, list[str]]] = [
    ("AWS", [r"\baws\b", r"\bamazon web services\b"]),
    ("GCP", [r"\bgcp\b", r"\bgoogle cloud\b(?:\s+platform)?"]),
    ("Azure", [r"\bazure\b", r"\bmicrosoft azure\b"]),
    ("Databricks", [r"\bdatabricks\b"]),
    ("Snowflake", [r"\bsnowflake\b"]),
    ("BigQuery", [r"\bbigquery\b", r"\bbig\s+query\b"]),
    ("Redshift", [r"\bredshift\b"]),
    ("Spark", [r"\bspark\b", r"\bpyspark\b", r"\bapache\s+spark\b"]),
    ("Airflow", [r"\bairflow\b"]),
    ("Kafka", [r"\bkafka\b"]),
    ("Flink", [r"\bflink\b"]),
    ("Hadoop", [r"\bhadoop\b"]),
    ("Kubernetes", [r"\bkubernetes\b", r"\bk8s\b"]),
    ("Docker", [r"\bdocker\b"]),
    ("Terraform", [r"\bterraform\b"]),
]

# The cloud providers among the platforms, and the profile thresholds.
CLOUD_PROVIDERS = ["AWS", "GCP", "Azure"]
PLATFORM_HEAVY_THRESHOLD = 6
MULTI_CLOUD_MIN_MENTIONS = 2
MULTI_CLOUD_MIN_PROVIDERS = 2

# Seniority read from the title: pattern and level, first match wins.
TITLE_LEVELS: list[tuple[str, str]] = [
    (r"\b(vp|vice president)\b", "vp"),
    (r"\b(director)\b", "director"),
    (r"\b(c-level|cto|cfo|ceo|coo|chief)\b", "executive"),
    (r"\b(head of)\b", "manager"),
    (r"\b(principal)\b", "lead"),
    (r"\b(staff)\b", "lead"),
    (r"\b(senior|sr\.?)\b", "senior"),
    (r"\b(lead|tech lead|team lead)\b", "lead"),
    (r"\b(manager)\b", "manager"),
    (r"\b(junior|jr\.?|associate|entry[- ]?level)\b", "entry"),
    (r"\b(new grad|new graduate|recent graduate)\b", "entry"),
    (r"\b(intern|internship|co-op|coop)\b", "intern"),
]

# Years-of-experience forms: a range (two groups), then three single forms.
YEARS_RANGE = r"(\d{1,2})\s*\+?\s*(?:to|-)\s*(\d{1,2})\s*(?:\+\s*)?years?\b"
YEARS_SINGLE = [
    r"(\d{1,2})\s*\+\s*years?\b",
    r"(?:at least|minimum|min\.?|over)\s*(\d{1,2})\s*years?\b",
    r"(\d{1,2})\s*years?\s*(?:of\s+)?(?:experience|exp\.?)\b",
]
YEARS_CAP = 30

# Years-to-level bands: the highest minimum years for each level, in order;
# anything above the last band is 'director'.
YEARS_BANDS: list[tuple[int, str]] = [
    (0, "intern"),
    (1, "entry"),
    (3, "mid"),
    (6, "senior"),
    (10, "lead"),
]
YEARS_TOP_LEVEL = "director"

# Non-technology title terms (alternatives of one word-bounded group).
NON_IT_TITLE_TERMS = [
    r"cook", r"chef", r"baker", r"bartender", r"barista", r"waiter", r"waitress", r"busser", r"dishwasher",
    r"food\s*service", r"catering", r"kitchen", r"sous\s*chef", r"line\s*cook", r"prep\s*cook",
    r"electrician", r"plumber", r"carpenter", r"welder", r"mechanic", r"hvac", r"janitor", r"custodian",
    r"landscap", r"roofer", r"mason", r"painter(?!\s*(ui|ux|product|visual))",
    r"forklift", r"warehouse\s*associate", r"warehouse\s*worker",
    r"truck\s*driver", r"cdl\s*driver", r"delivery\s*driver",
    r"nurse\b", r"nursing", r"rn\b", r"lpn\b", r"cna\b", r"phlebotom", r"radiolog",
    r"medical\s*assistant", r"dental", r"hygienist", r"pharmacist", r"pharmacy\s*tech",
    r"physician", r"surgeon", r"therapist(?!\s*(ui|ux))", r"paramedic", r"emt\b",
    r"paralegal", r"legal\s*secretary", r"legal\s*assistant", r"attorney", r"lawyer",
    r"retail\s*sales\s*associate", r"cashier", r"store\s*clerk",
    r"merchandiser", r"stock\s*clerk", r"stocker",
    r"humint", r"sigint", r"geoint", r"imagery\s*analyst", r"biometric", r"fingerprint",
    r"intelligence\s*(instructor|trainer|collector)",
    r"combat", r"infantry", r"artillery", r"munitions", r"armament", r"ordnance",
    r"force\s*protection", r"security\s*guard", r"armed\s*guard",
    r"construction\s*(worker|laborer|foreman|superintendent)",
    r"heavy\s*equipment\s*operator", r"crane\s*operator",
    r"surveyor(?!\s*(software|data))",
    r"diesel\s*mechanic", r"fleet\s*mechanic", r"auto\s*mechanic",
    r"dispatcher(?!\s*(software|system))",
    r"receptionist", r"file\s*clerk", r"mail\s*clerk",
    r"teacher(?!\s*(tech|software|engineering))",
    r"substitute\s*teacher", r"tutor(?!\s*(ai|software|data))",
    r"housekeeper", r"housekeeping", r"maid", r"cleaning",
    r"idos\b", r"lame\b",
]

# Technology title terms; a match overrides the non-technology list.
IT_TITLE_TERMS = [
    r"software", r"developer", r"engineer(?:ing)?", r"programmer", r"architect", r"devops", r"sre\b",
    r"data\s*(scientist|engineer|analyst|architect)",
    r"machine\s*learning", r"deep\s*learning", r"ai\b", r"ml\b", r"llm\b", r"nlp\b",
    r"cloud", r"aws", r"azure", r"gcp", r"kubernetes", r"docker", r"terraform",
    r"full\s*stack", r"front\s*end", r"back\s*end", r"frontend", r"backend", r"fullstack",
    r"product\s*(manager|owner|design)", r"program\s*manager",
    r"ux\b", r"ui\b", r"user\s*experience", r"user\s*interface",
    r"cyber", r"security\s*(engineer|analyst|architect)", r"infosec",
    r"database", r"dba\b", r"sql\b", r"etl\b", r"data\s*warehouse",
    r"network\s*(engineer|architect|admin)", r"sysadmin", r"system\s*admin",
    r"it\s*(manager|director|specialist|support|admin)",
    r"help\s*desk", r"technical\s*support", r"desktop\s*support",
    r"scrum", r"agile", r"devsecops", r"platform\s*engineer",
    r"qa\b", r"quality\s*assurance", r"test\s*(engineer|automation)", r"sdet\b",
    r"business\s*(analyst|intelligence)", r"bi\b", r"analytics",
    r"erp\b", r"salesforce", r"sap\b", r"crm\b",
    r"web\s*developer", r"mobile\s*developer", r"ios\b", r"android\b",
    r"python", r"java\b", r"javascript", r"typescript", r"react", r"node\.?js",
    r"solutions?\s*(engineer|architect|consultant)",
    r"technical\s*(writer|lead|director|program)",
    r"information\s*technology", r"information\s*systems",
    r"site\s*reliability", r"reliability\s*engineer",
    r"infrastructure", r"firmware", r"embedded", r"robotics",
    r"blockchain", r"fintech", r"saas",
    r"computer\s*scientist",
]

# Location texts that say the United States outright (substring tests).
US_SIGNALS = ["united states", ", us", " us ", "(us)", "usa"]

# Two-letter US state codes (lower case) recognised after a comma.
US_STATE_CODES = [
    "al", "ak", "az", "ar", "ca", "co", "ct", "de", "fl", "ga", "hi", "id", "il", "in",
    "ia", "ks", "ky", "la", "me", "md", "ma", "mi", "mn", "ms", "mo", "mt", "ne", "nv",
    "nh", "nj", "nm", "ny", "nc", "nd", "oh", "ok", "or", "pa", "ri", "sc", "sd", "tn",
    "tx", "ut", "vt", "va", "wa", "wv", "wi", "wy", "dc",
]

# US state names, tested as substrings of the location.
US_STATE_NAMES = [
    "alabama", "alaska", "arizona", "arkansas", "california", "colorado",
    "connecticut", "delaware", "florida", "georgia", "hawaii", "idaho",
    "illinois", "indiana", "iowa", "kansas", "kentucky", "louisiana",
    "maine", "maryland", "massachusetts", "michigan", "minnesota",
    "mississippi", "missouri", "montana", "nebraska", "nevada",
    "new hampshire", "new jersey", "new mexico", "new york",
    "north carolina", "north dakota", "ohio", "oklahoma", "oregon",
    "pennsylvania", "rhode island", "south carolina", "south dakota",
    "tennessee", "texas", "utah", "vermont", "virginia", "washington",
    "west virginia", "wisconsin", "wyoming", "district of columbia",
]

# Major US cities, tested as substrings of the location.
US_CITY_NAMES = [
    "san francisco", "los angeles", "new york", "chicago", "seattle",
    "austin", "boston", "denver", "atlanta", "dallas", "houston",
    "san jose", "san diego", "portland", "phoenix", "philadelphia",
    "minneapolis", "miami", "detroit", "charlotte", "nashville",
    "raleigh", "salt lake", "las vegas", "sacramento", "pittsburgh",
    "st. louis", "st louis", "tampa", "orlando", "indianapolis",
    "columbus", "cleveland", "kansas city", "milwaukee", "richmond",
    "boulder", "palo alto", "mountain view", "sunnyvale", "cupertino",
    "redmond", "menlo park", "santa clara", "irvine", "plano",
    "arlington", "bellevue", "ann arbor", "durham", "chapel hill",
    "cambridge", "somerville", "fort worth", "fort meade",
    "fort bragg", "fort liberty", "huntsville",
]

# Bare remote forms kept as US, and the remote-then-US prefix pattern.
US_REMOTE_FORMS = ["remote", "remote, us", "remote - us", "anywhere"]
US_REMOTE_PREFIX = r"^remote\s*[-–/]\s*(us|usa|united states)"

# Markers that make a 'remote' location foreign (substring tests).
REMOTE_FOREIGN_MARKERS = [
    "uk", "europe", "emea", "apac", "canada", "india", "germany",
    "france", "singapore", "japan", "australia", "brazil", "mexico",
    "ireland", "london", "berlin", "toronto", "sydney", "amsterdam",
    "paris", "dublin", "munich", "stockholm", "tel aviv", "bangalore",
    "hyderabad", "mumbai", "pune", "taiwan", "korea", "china",
    "hong kong", "manila", "vietnam", "thailand", "poland", "czech",
    "romania", "bucharest", "spain", "italy", "netherlands", "switzerland",
    "basel", "zurich", "noida", "gurgaon",
]

# Markers of a location outside the United States (substring tests).
NON_US_MARKERS = [
    "international", "united kingdom", "uk", "england", "london", "manchester",
    "canada", "toronto", "vancouver", "montreal", "ottawa",
    "india", "bangalore", "hyderabad", "mumbai", "pune", "noida", "gurgaon", "chennai",
    "germany", "berlin", "munich", "hamburg", "frankfurt",
    "france", "paris", "lyon",
    "japan", "tokyo", "osaka",
    "singapore", "taiwan", "taipei",
    "australia", "sydney", "melbourne", "brisbane",
    "ireland", "dublin", "cork",
    "netherlands", "amsterdam", "rotterdam",
    "spain", "madrid", "barcelona",
    "italy", "milan", "rome",
    "brazil", "sao paulo",
    "mexico", "mexico city", "guadalajara",
    "korea", "seoul",
    "china", "beijing", "shanghai", "shenzhen",
    "hong kong", "israel", "tel aviv",
    "switzerland", "zurich", "basel", "geneva",
    "sweden", "stockholm",
    "poland", "warsaw", "krakow", "wroclaw",
    "czech", "prague",
    "romania", "bucharest",
    "portugal", "lisbon",
    "philippines", "manila",
    "vietnam", "ho chi minh",
    "thailand", "bangkok",
    "malaysia", "kuala lumpur",
    "uae", "dubai", "abu dhabi",
    "saudi", "riyadh",
    "kenya", "nairobi",
    "south africa", "cape town", "johannesburg",
    "nigeria", "lagos",
    "argentina", "buenos aires",
    "colombia", "bogota", "medellin",
    "chile", "santiago",
    "emea", "apac", "latam",
    "djibouti", "kuwait",
]

# US state names to two-letter codes.
US_STATES: dict[str, str] = {
    "alabama": "AL", "alaska": "AK", "arizona": "AZ", "arkansas": "AR",
    "california": "CA", "colorado": "CO", "connecticut": "CT", "delaware": "DE",
    "florida": "FL", "georgia": "GA", "hawaii": "HI", "idaho": "ID",
    "illinois": "IL", "indiana": "IN", "iowa": "IA", "kansas": "KS",
    "kentucky": "KY", "louisiana": "LA", "maine": "ME", "maryland": "MD",
    "massachusetts": "MA", "michigan": "MI", "minnesota": "MN", "mississippi": "MS",
    "missouri": "MO", "montana": "MT", "nebraska": "NE", "nevada": "NV",
    "new hampshire": "NH", "new jersey": "NJ", "new mexico": "NM", "new york": "NY",
    "north carolina": "NC", "north dakota": "ND", "ohio": "OH", "oklahoma": "OK",
    "oregon": "OR", "pennsylvania": "PA", "rhode island": "RI", "south carolina": "SC",
    "south dakota": "SD", "tennessee": "TN", "texas": "TX", "utah": "UT",
    "vermont": "VT", "virginia": "VA", "washington": "WA", "west virginia": "WV",
    "wisconsin": "WI", "wyoming": "WY", "district of columbia": "DC",
}

# Country aliases to canonical names; 'ca' is an alias that names no country
# (California or Canada), so it maps to None.
COUNTRIES: dict[str, str | None] = {
    "us": "United States", "usa": "United States", "u.s.": "United States",
    "u.s.a.": "United States", "united states": "United States",
    "united states of america": "United States",
    "uk": "United Kingdom", "u.k.": "United Kingdom", "united kingdom": "United Kingdom",
    "great britain": "United Kingdom", "england": "United Kingdom",
    "canada": "Canada", "ca": None,
    "germany": "Germany", "deutschland": "Germany",
    "france": "France", "japan": "Japan", "india": "India",
    "australia": "Australia", "singapore": "Singapore",
    "ireland": "Ireland", "netherlands": "Netherlands",
    "sweden": "Sweden", "switzerland": "Switzerland",
    "spain": "Spain", "italy": "Italy", "brazil": "Brazil",
    "south korea": "South Korea", "korea": "South Korea",
    "israel": "Israel", "poland": "Poland", "mexico": "Mexico",
    "portugal": "Portugal", "denmark": "Denmark", "norway": "Norway",
    "finland": "Finland", "belgium": "Belgium", "austria": "Austria",
    "czech republic": "Czech Republic", "czechia": "Czech Republic",
    "new zealand": "New Zealand", "taiwan": "Taiwan",
    "hong kong": "Hong Kong", "china": "China",
    "philippines": "Philippines", "indonesia": "Indonesia",
    "malaysia": "Malaysia", "thailand": "Thailand", "vietnam": "Vietnam",
    "romania": "Romania", "ukraine": "Ukraine", "argentina": "Argentina",
    "colombia": "Colombia", "chile": "Chile", "costa rica": "Costa Rica",
    "uae": "United Arab Emirates", "united arab emirates": "United Arab Emirates",
    "dubai": "United Arab Emirates", "qatar": "Qatar",
    "saudi arabia": "Saudi Arabia", "egypt": "Egypt",
    "south africa": "South Africa", "nigeria": "Nigeria", "kenya": "Kenya",
}

# Well-known US cities (lower case) to their state codes.
US_CITY_STATES: dict[str, str] = {
    "new york": "NY", "nyc": "NY", "manhattan": "NY", "brooklyn": "NY",
    "san francisco": "CA", "sf": "CA", "los angeles": "CA", "la": "CA",
    "san jose": "CA", "san diego": "CA", "palo alto": "CA", "mountain view": "CA",
    "sunnyvale": "CA", "cupertino": "CA", "menlo park": "CA", "santa clara": "CA",
    "redwood city": "CA", "oakland": "CA", "berkeley": "CA", "irvine": "CA",
    "seattle": "WA", "bellevue": "WA", "redmond": "WA",
    "austin": "TX", "dallas": "TX", "houston": "TX", "san antonio": "TX", "plano": "TX",
    "chicago": "IL", "boston": "MA", "cambridge": "MA",
    "denver": "CO", "boulder": "CO",
    "atlanta": "GA", "miami": "FL", "tampa": "FL", "orlando": "FL",
    "phoenix": "AZ", "scottsdale": "AZ",
    "portland": "OR", "nashville": "TN", "charlotte": "NC", "raleigh": "NC",
    "durham": "NC", "pittsburgh": "PA", "philadelphia": "PA",
    "detroit": "MI", "ann arbor": "MI", "minneapolis": "MN",
    "salt lake city": "UT", "washington": "DC", "arlington": "VA",
    "mclean": "VA", "reston": "VA", "herndon": "VA",
}

# Words that mark a posting as open to remote work (substring tests).
REMOTE_KEYWORDS = ["remote", "work from home", "wfh", "anywhere", "distributed"]

# Separators between the parts of a free-text location.
LOCATION_SPLIT = r"\s*[,/|–—-]\s*|\s+(?:and)\s+"

# Strict audit: redirect targets that mean the posting is gone.
DEAD_REDIRECT_PATTERNS = [r"/search\??", r"/jobs/?$", r"/careers/?$", r"[?&]q="]

# Strict audit: page wording that means the posting is closed, in priority order.
DEAD_PAGE_PHRASES = [
    "this job is no longer available",
    "this position has been filled",
    "this position is no longer available",
    "this job has been closed",
    "job not found",
    "page not found",
    "no longer accepting applications",
    "this role has been filled",
    "this posting has expired",
    "sorry, this job has expired",
    "this job posting is no longer active",
    "the position you requested is no longer available",
    "this requisition is no longer active",
    "job has been removed",
    "this opening is no longer available",
    "we couldn't find that job",
    "this job is no longer posted",
]
DEAD_PAGE_SCAN_CHARS = 5000

# Board discovery: the ATS domains a link must mention, and the URL shape.
ATS_DOMAINS = [
    "greenhouse.io", "lever.co", "ashbyhq.com", "myworkdayjobs.com", "smartrecruiters.com",
]
URL_PATTERN = r"""https?://[^\s\x1c-\x1f\)\]>"']+"""
URL_TRAILING = ".,;:!?)"

# Board URL patterns, tried in order: source type, pattern, slug group.
BOARD_URL_PATTERNS: list[tuple[str, str, int]] = [
    ("greenhouse", r"(?:boards(?:-api)?|job-boards)\.greenhouse\.io/(?:v1/boards/)?([a-z0-9_-]+)", 1),
    ("lever", r"(?:jobs|api)\.lever\.co/(?:v0/postings/)?([a-z0-9_-]+)", 1),
    ("ashby", r"(?:jobs|api)\.ashbyhq\.com/(?:posting-api/job-board/)?([a-z0-9_-]+)", 1),
    ("workday", r"([a-z0-9_-]+)\.wd(\d+)\.myworkdayjobs\.com/(?:en-US/)?([a-z0-9_-]+)", 1),
    ("workday", r"(https?://[^/]+)/wday/cxs/([a-z0-9_-]+)/([a-z0-9_-]+)", 2),
    ("smartrecruiters", r"(?:jobs|careers)\.smartrecruiters\.com/([a-zA-Z0-9_-]+)", 1),
]

# The five applicant-tracking systems, in registry order.
SOURCE_TYPES = ["greenhouse", "lever", "workday", "ashby", "smartrecruiters"]

# Vendor API templates for the first request of a crawl; {slug} is the board.
REQUEST_TEMPLATES = {
    "greenhouse": "https://boards-api.greenhouse.io/v1/boards/{slug}/jobs?content=true",
    "lever": "https://api.lever.co/v0/postings/{slug}?mode=json",
    "ashby": "https://api.ashbyhq.com/posting-api/job-board/{slug}",
    "smartrecruiters": "https://api.smartrecruiters.com/v1/companies/{slug}/postings?limit=100&offset={offset}",
}
WORKDAY_PAGE_SIZE = 20
SMARTRECRUITERS_PAGE_SIZE = 100
SMARTRECRUITERS_APPLY = "https://jobs.smartrecruiters.com/{slug}/{id}"

# Postings older than this many days before the as-of time are rejected.
MAX_AGE_DAYS = 90
