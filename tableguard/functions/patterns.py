"""Statement patterns used across the script analysis.

They use no lookaround, so the same text works in Spark (Java regex) and in
DuckDB (RE2), which the tests use as an independent oracle. Each is matched
from the start of a statement whose lines were stripped and joined by spaces.
"""

# A quoted SQL literal.
QUOTED_LITERAL = r"'[^']*'"

# A DDL statement and its type (the first word).
DDL_TYPE = r"(?i)^(CREATE|ALTER|DROP|TRUNCATE)\b"

# Statements the fallback rule calls irreversible besides DROP and TRUNCATE.
DROP_COLUMN_STMT = r"(?i)^ALTER\s+TABLE\s+\S+\s+DROP\s+COLUMNS?\b"
CREATE_OR_REPLACE_STMT = r"(?i)^CREATE\s+OR\s+REPLACE\s+TABLE\b"

# Statements that need a snapshot of their table first, and that table.
RISKY = r"(?i)^(?:TRUNCATE|(?:DROP|ALTER|CREATE\s+OR\s+REPLACE)\s+TABLE)\b"
RISKY_TABLE = (
    r"(?i)^(?:DROP|TRUNCATE|ALTER|CREATE\s+OR\s+REPLACE)\s+TABLE\s+"
    r"(?:IF\s+EXISTS\s+)?([^\s;(]+)"
)

# The table any table DDL changes (schema history).
CHANGED_TABLE = (
    r"(?i)^(?:CREATE\s+(?:OR\s+REPLACE\s+)?TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?"
    r"|(?:ALTER|TRUNCATE)\s+TABLE\s+|DROP\s+TABLE\s+(?:IF\s+EXISTS\s+)?)([^\s;(]+)"
)

# The table a data-changing statement writes.
WRITTEN_TABLE = (
    r"(?i)^(?:INSERT\s+(?:INTO|OVERWRITE)\s+(?:TABLE\s+)?|UPDATE\s+|DELETE\s+FROM\s+"
    r"|MERGE\s+INTO\s+)([^\s;(]+)"
)

# A table rename: group 1 is renamed to group 2.
TABLE_RENAME = r"(?i)^ALTER\s+TABLE\s+([^\s;(]+)\s+RENAME\s+TO\s+([^\s;(]+)"

# Inverse rules; a name is a run without white space, `;` or `(`.
NAME = r"([^\s;(]+)"
CREATE_TABLE = r"(?i)^CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?" + NAME
ALTER_TABLE = r"(?i)^ALTER\s+TABLE\s+" + NAME
ADD_COLUMN = r"(?i)^ALTER\s+TABLE\s+" + NAME + r"\s+ADD\s+COLUMN\s+" + NAME
RENAME_COLUMN = (
    r"(?i)^ALTER\s+TABLE\s+" + NAME + r"\s+RENAME\s+COLUMN\s+" + NAME + r"\s+TO\s+" + NAME
)
DROP_COLUMN = r"(?i)^ALTER\s+TABLE\s+" + NAME + r"\s+DROP\s+COLUMN\s+" + NAME

# A revert's body line naming the reverted commit.
REVERTS_COMMIT = r"^This reverts commit ([0-9a-fA-F]{40})\.$"

# Backup table names: `<original>_backup_<YYYYMMDD_HHMMSS>`.
BACKUP_NAME = r"^(.+)_backup_([0-9]{8}_[0-9]{6})$"

# Names the reconciler never reports as extra.
PROTECTED_TABLES = ("ddl_audit_log", "ddl_backup_manifest")
BACKUP_MARK = "_backup_"
