from collections import defaultdict
from itertools import product

from tests.support import brute_force as bf
from tests.support.samples import LEXICON, assert_same_rows, create_df
from tests.support.stated_rules import DATABASE_TABLES
from understudy.jobs.tuning import tune_thresholds
from understudy.operators.detection import lexicon_vote
from understudy.plans.rules import DetectionRules
from understudy.queries.detection import tune_detection_thresholds

DEFAULT_THRESHOLDS = (50, 50, 40)
NAME_COLUMNS = "requester_nome assigned_to_person pessoa full_name owner_nombre reviewer field1 field5"


def get_true_class(column):
    if column in [*NAME_COLUMNS.split(), "middle_name"]:
        return "name"
    if (
        column in ("requester_correio", "reviewer_contact", "field2")
        or "mail" in column
    ):
        return "email"
    return "phone" if column in ("telefone", "field3", "whatsapp") else None


def count_errors(examples, thresholds):
    def predict(votes):
        candidates = zip(("email", "phone", "name"), votes, thresholds)
        return next(
            (
                pii_type
                for pii_type, (hits, n), pct in candidates
                if 100 * hits > pct * n
            ),
            None,
        )

    return sum(predict(votes) != label for label, votes in examples)


def test_leave_one_table_out_grid_search_matches_brute_force(spark, folder, model):
    monthly_values = defaultdict(list)
    examples = defaultdict(list)
    for table, column in model.string_columns():
        for row in model.rows(table):
            if row[column] is not None and column not in ("field4", "contact"):
                monthly_values[table, column, str(row["created_at"])[:7]].append(
                    row[column]
                )
    for (table, column, _), values in monthly_values.items():
        sample = bf.sample(values)
        checks = (
            (bf.votes_email, sample),
            (bf.votes_phone, sample),
            (model.votes_name, sample[:10]),
        )
        examples[table].append(
            (
                get_true_class(column),
                [(sum(map(*check)), len(check[1])) for check in checks],
            )
        )

    grid = list(product(range(10, 100, 10), repeat=3))
    errors = {
        table: {params: count_errors(examples[table], params) for params in grid}
        for table in DATABASE_TABLES
    }
    expected = []
    for held_out in [*DATABASE_TABLES, "*"]:
        eval_tables = DATABASE_TABLES if held_out == "*" else [held_out]
        _, _, best_params = min(
            (
                sum(
                    errors[table][params]
                    for table in DATABASE_TABLES
                    if table != held_out
                ),
                sum(abs(a - b) for a, b in zip(params, DEFAULT_THRESHOLDS)),
                params,
            )
            for params in grid
        )
        totals = (
            sum(errors[table][params] for table in eval_tables)
            for params in (best_params, DEFAULT_THRESHOLDS)
        )
        expected.append(
            (
                held_out,
                *best_params,
                sum(len(examples[table]) for table in eval_tables),
                *totals,
            )
        )
    assert_same_rows(tune_detection_thresholds(spark, folder), expected)


def test_saves_best_rules_and_reports_empty_tables(spark, tmp_path):
    # Synthetic values: 30% are email addresses, which is below the default threshold.
    values = [f"{n}@x.example" for n in range(3)] + list("abcdefg")
    tables = {
        "full": create_df(spark, "a string", *zip(values)),
        "empty": create_df(spark, "a string"),
    }
    labels = {("full", "a"): "email", ("empty", "a"): None}
    results = tune_thresholds(
        tables, labels, "NULL", lexicon_vote(LEXICON), str(tmp_path)
    )
    assert_same_rows(
        results,
        [
            ("*", 20, 50, 40, 1, 0, 1),
            ("full", *DEFAULT_THRESHOLDS, 1, 1, 1),
            ("empty", 20, 50, 40, 0, 0, 0),
        ],
    )
    assert DetectionRules.load(spark, f"{tmp_path}/rules.json") == DetectionRules(
        email_percent=20
    )
