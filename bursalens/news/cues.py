"""Indonesian cue words for the summary extraction rules, and fallback values for when no rule matches."""

# Who: company name terminators in headlines, speech verbs and executive titles.
HEADLINE_TERMINATORS = ("PADA", "RAIH", "MENCATAT", "Tbk", "MERAIH")
SPEECH_VERBS = (
    "menurut",
    "kata",
    "ujar",
    "ungkap",
    "jelas",
    "tutur",
    "sebut",
    "papar",
    "nyata",
    "terang",
)
ROLE_CONNECTORS = (",", " selaku", " sebagai")
ROLES = ("Direktur", "Presiden", "CEO", "CFO", "Manajer", "Ketua")

# What: statements about profit, revenue and performance.
REPORTING_VERBS = ("mencatat", "membukukan", "meraih", "mengalami")
PROFIT = ("laba",)
REVENUE = ("pendapatan", "penjualan")
PERFORMANCE = ("kinerja", "performa")
SENTIMENT_WORDS = ("positif", "negatif", "baik", "buruk", "meningkat", "menurun")

# When: prepositions of time, reporting periods and months.
TIME_PREPOSITIONS = ("pada", "untuk", "sepanjang", "di")
PERIODS = ("kuartal", "semester", "periode", "tahun")
MONTHS = (
    "Januari",
    "Februari",
    "Maret",
    "April",
    "Mei",
    "Juni",
    "Juli",
    "Agustus",
    "September",
    "Oktober",
    "November",
    "Desember",
)

# Where: nouns for business locations.
LOCATION_NOUNS = ("kantor", "gedung", "pusat")

# Why: causal connectors, reason nouns and phrases that refer back to a result.
CAUSAL_CONNECTORS = ("karena", "disebabkan", "didorong", "berkat", "akibat", "lantaran")
REASONS = ("faktor", "alasan")
COPULAS = ("adalah", "ialah", "yakni")
RESULTS = ("hal ini", "peningkatan ini", "penurunan ini")
CAUSED_BY = ("karena", "disebabkan", "dipengaruhi")

# How: methods, actions taken, and improvements and their targets.
METHOD_PREPOSITIONS = ("melalui", "dengan", "berkat", "lewat")
METHOD_NOUNS = ("strategi", "pendekatan", "metode", "cara", "upaya")
ACTIONS = ("upaya", "langkah", "tindakan", "inisiatif")
ACTION_QUALIFIERS = ("yang dilakukan", "yang diterapkan")
IMPROVEMENTS = ("efisiensi", "optimalisasi", "peningkatan", "penguatan")
IMPROVEMENT_TARGETS = ("operasional", "kinerja", "strategi")

# Fallback values used when no rule extracts a company, location, cause or strategy.
NO_COMPANY = "Perusahaan tidak terdeteksi"
NO_LOCATION = "Lokasi tidak ditemukan"
NO_CAUSE = "Faktor tidak disebutkan secara spesifik"
NO_STRATEGY = "Strategi tidak dijelaskan secara detail"
