import uuid

import pytest

from tests.support.samples import create_df
from understudy.sources.database import TEXT, Database


@pytest.fixture(scope="session")
def shop(spark):
    """Small synthetic database with one table lacking an id, one without PII and one empty."""
    users_schema = "id bigint, name string, email string"
    tables = {
        "users": create_df(
            spark, users_schema, (1, "rui da paz", "rui@example.org"), (2, "", None)
        ),
        "log book": create_df(
            spark,
            "`the.note` string",
            *[("ask rui da paz at rui@example.org",)] * 2,
            (None,)
        ),
        "stock": create_df(spark, "id bigint, amount int", (1, 5)),
        "leads": create_df(spark, users_schema),
    }
    return Database(tables, {("log book", "the.note"): TEXT})
