"""Reference SQL (DuckDB dialect) for jobs whose answer SQL can state.

Each statement computes what the job of the same name returns, over views
named after the tables; tests compare the Spark job with it.  Constants
live beside the operators they check; this module only collects them.
"""

from podium.operators.files_sql import FILES_SQL
from podium.operators.members_sql import MEMBERS_SQL
from podium.operators.records_sql import RECORDS_SQL
from podium.operators.results_sql import RESULTS_SQL
from podium.operators.sheets_sql import SHEETS_SQL

ORACLE_SQL: dict[str, str] = {**RESULTS_SQL, **MEMBERS_SQL, **SHEETS_SQL, **FILES_SQL,
                              **RECORDS_SQL}
