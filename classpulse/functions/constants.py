"""Domain constants shared by every job, kept in one place."""

# Branch codes used by the enrolment-movement reports, with the branch names
# used by every snapshot table.
BRANCH_CODES = {
    "HP": "Harbor Point",
    "HC": "Hillcrest",
    "RS": "Riverside",
    "OT": "Old Town",
    "LK": "Lakeside",
}

# Labels that stand in for a blank grouping value in the commercial reports.
NO_FUNNEL = "Sem Funil (Histórico)"
NO_SOURCE = "Desconhecido"
NO_RESPONSIBLE = "Sem Responsável"
NO_REASON = "Não informado"

# Deal status values in the deal snapshots.
WON, LOST, OPEN, PAUSED = "won", "lost", "open", "paused"

# Stage codes in class names, as the dashboard SQL extracts them: the
# leftmost match wins; at one position the earlier alternative wins.
SQL_STAGE_PATTERN = (
    "ADV|BGN|ELE|INT|MST|PTEE|TEE|TEA|UPP|VAN|JUN|CPSTA|PSTA|STA|NUR|YNG|TTM|IE_FRA|PRI|TOD"
)
# Codes that the SQL rule renames after extraction.
SQL_STAGE_RENAMES = {"TTM": "TEA", "IE_FRA": "FRA"}

# Stage codes searched as whole words by the snapshot-diff job, in priority
# order; YOUNG is reported as YNG.
WORD_STAGES = [
    "ADV", "BGN", "ELE", "INT", "MST", "PRI", "PST", "PTE", "STA",
    "TEA", "TEE", "UPP", "YNG", "YOUNG", "NUR", "JUN", "TEEN",
]
WORD_STAGE_RENAMES = {"YOUNG": "YNG"}
UNKNOWN_STAGE = "?"

# Stage keywords searched as substrings of a report's stage text, in
# priority order, with the code each one gives.
REPORT_STAGE_KEYWORDS = [
    ("ADV", "ADV"),
    ("BGN", "BGN"),
    ("BEGINNER", "BGN"),
    ("ELE", "ELE"),
    ("INT", "INT"),
    ("MST", "MST"),
    ("MASTER", "MST"),
    ("PRI", "PRI"),
    ("PRE", "PRI"),
    ("TEA", "TEA"),
    ("TEE", "TEE"),
    ("UPP", "UPP"),
    ("VAN", "VAN"),
]

# Event types kept from the enrolment-movement report.
REPORT_EVENT_TYPES = [
    "Rescisão", "Trancamento", "Cancelamento", "Matrícula", "Rematrícula", "Transferência",
]
# A reason containing this text marks an operational exit (the class never
# started), not a real loss.
CLASS_NOT_FORMED = "turma não formou"

# CRM custom-field labels and value scales.
FIELD_TEMPERATURE = "Temperatura do Lead"
FIELD_UNIT = "Unidade de Interesse"
FIELD_SEMESTER = "Semestre de Interesse"
FIELD_TIPO = "Tipo"
FIELD_SCHEDULED = "Agendamento"
FIELD_ATTENDED = "Comparecimento"
FIELD_ATTEMPTS = "Tentativa de Contato"
FIELD_RETURNS = "Retorno de Contato"
# Second temperature scale, mapped onto the first.
TEMPERATURE_SCALE = {"Alto": "Quente", "Médio": "Morno", "Baixo": "Frio"}
# Custom-field answers read as yes.
TRUE_WORDS = ["sim", "yes", "true", "1"]

# Renewal statuses.
RENEWED, PENDING, CANCELLED = "Renovado", "Pendente", "Cancelado"

# Collection-tracking default status.
NO_CONTACT = "Sem contato"

# Late-fee rule on overdue installments: 2% fine, 1% simple interest per 30 days.
LATE_FINE_RATE = 0.02
LATE_INTEREST_RATE_30D = 0.01

# Time zone the school reads its clocks in.
SCHOOL_TZ = "America/Recife"

# Grade pass mark.
PASS_MARK = 7.0
