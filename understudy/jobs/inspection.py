"""Find PII that a run would leave in cleartext, and draft a policy that covers it."""

from pyspark.sql import DataFrame

from understudy.functions import segments
from understudy.functions.patterns import BASIC_RULES, EMAIL, NAME, PHONE
from understudy.operators.cells import COLUMN_KEY, all_string_columns, melt
from understudy.operators.frames import materialize, summarize
from understudy.operators.prose import SpanFinder, get_known_names
from understudy.plans.policy import Policy
from understudy.plans.treatments import AS_FREE_TEXT, KEEP, Plan, ColumnTreatment
from understudy.sources.database import Tables

_FREE_TEXT = AS_FREE_TEXT.label


def find_missed_pii_columns(tables: Tables, plan: Plan) -> DataFrame:
    """Return the columns that the plan leaves unchanged but contain emails, phones or known names.

    Unlike detection, this scans every cell case-insensitively, so it also catches subject lines
    with an occasional email address and columns of lowercase names. Each column is reported with
    its ``cells``, ``with_email``, ``with_phone`` and ``with_name`` counts and a ``suggestion``: a
    PII type if most cells consist solely of one value of that type, otherwise ``free_text``.
    """
    untreated_columns = {
        table: [name for name in names if plan.treatment(table, name) == KEEP]
        for table, names in all_string_columns(tables).items()
    }
    finder = SpanFinder(
        get_known_names(tables, plan), BASIC_RULES, after=(), ignore_case=True
    )
    values = summarize(
        melt(tables, untreated_columns), [*COLUMN_KEY, "value AS text"], n="count(*)"
    )
    spans_df = finder.find(values, "text", COLUMN_KEY).selectExpr(
        *COLUMN_KEY, "n", "text", f"{segments.spans('segments')} AS spans"
    )
    pii_types = (EMAIL, PHONE, NAME)
    count_exprs = {
        f"with_{t}": f"sum(IF(array_contains(spans.pii_type, '{t}'), n, 0))"
        for t in pii_types
    }
    full_match_type = "IF(length(get(spans, 0).original) = length(trim(text)), get(spans, 0).pii_type, NULL)"
    when_clauses = (
        f"WHEN sum(IF({full_match_type} = '{t}', n, 0)) * 2 > sum(n) THEN '{t}'"
        for t in pii_types
    )
    suggestion = f"CASE {' '.join(when_clauses)} ELSE '{_FREE_TEXT}' END"
    counts = summarize(
        spans_df, COLUMN_KEY, cells="sum(n)", **count_exprs, suggestion=suggestion
    )
    return counts.filter(f"{' + '.join(count_exprs)} > 0")


def draft_policy(tables: Tables, plan: Plan, path: str) -> DataFrame:
    """Write the suggestions from ``find_missed_pii_columns`` as a policy file and return them.

    The policy is case-insensitive and also scans classified columns as free text, so a run that
    uses it replaces every value found here.
    """
    missed_columns = materialize(find_missed_pii_columns(tables, plan))
    rules = {
        (table, name): ColumnTreatment(
            None if suggestion == _FREE_TEXT else suggestion, is_text=True
        )
        for table, name, *_, suggestion in missed_columns.collect()
    }
    Policy(rules, ignore_case=True).save(missed_columns.sparkSession, path)
    return missed_columns
