"""DuckDB reference SQL defining each built-in job's expected output, independently of Spark."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_BATCH_SOURCES = {
    "history": "trips",
    "april": "trips_april",
    "combined": "(FROM trips UNION ALL BY NAME FROM trips_april)",
    "may": """(
        SELECT * EXCLUDE (Airport_Fee) REPLACE (
            try_cast(if(payment_type % 1 = 0, payment_type, NULL) AS BIGINT) AS payment_type,
            rate_code::BIGINT AS rate_code,
            fare_amount::DOUBLE AS fare_amount,
            tip_amount::DOUBLE AS tip_amount,
            total_amount::DOUBLE AS total_amount
        ), Airport_Fee AS airport_fee, NULL::VARCHAR AS store_and_fwd_flag
        FROM trips_may
    )""",
}


def load_expected_sql(job: Callable) -> str | None:
    """Load `<job>.sql` from the job's directory, to run on views named after the dataset's tables.

    The file may reference the CTEs in `batch_stages.sql` for the `history`, `april`, `combined`
    and `may` batches. Return None if there is no file, as for results that SQL cannot express.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    query = path.read_text(encoding="utf-8")
    template = Path(__file__).with_name("batch_stages.sql").read_text(encoding="utf-8")
    ctes = [
        template.format(batch=batch, source=source)
        for batch, source in _BATCH_SOURCES.items()
        if re.search(rf"\b{batch}_(raw|judged|silver)\b", query)
    ]
    return f"WITH\n{','.join(ctes)}SELECT * FROM (\n{query})" if ctes else query
