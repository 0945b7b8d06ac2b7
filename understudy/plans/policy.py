"""User-defined column rules that override detection.

A policy is a YAML file::

    tables:
      legacy_records:
        columns:
          - name: field5
            type: full_name
          - name: city
            type: keep

``tables`` may also be nested under a single key naming the store. Other keys in a rule are ignored.
A name may be a nested path, such as ``team[].phones[]``, or a path into a VARIANT or JSON text, such
as ``doc:customer.email``. ``phone`` also applies to integers, at any depth. A column listed both
with a PII type and as ``free_text`` goes through both passes. Setting ``ignore_case: true`` at the
same level as ``tables`` makes known names match case-insensitively in free text.
"""

from collections.abc import Container, Mapping
from dataclasses import dataclass, field, replace

import yaml
from pyspark.sql import SparkSession

from understudy.functions.patterns import PHONE
from understudy.functions.variants import VARIANT_PATH_SEPARATOR
from understudy.operators.nested import CellPaths, StringPaths, VariantPaths
from understudy.plans.treatments import (
    AS_EMAIL,
    AS_NAME,
    AS_PHONE,
    AS_FREE_TEXT,
    KEEP,
    Plan,
    ColumnTreatment,
)
from understudy.sources.database import Tables
from understudy.sources.files import Files

_TYPES = {
    "full_name": AS_NAME,
    "email": AS_EMAIL,
    "phone": AS_PHONE,
    "free_text": AS_FREE_TEXT,
    "keep": KEEP,
}


class PolicyError(ValueError):
    """Raised when a policy is malformed or does not match the table schemas."""


@dataclass(frozen=True)
class Policy:
    """Treatment overrides keyed by ``(table, column)``."""

    rules: Mapping[tuple[str, str], ColumnTreatment] = field(default_factory=dict)
    ignore_case: bool = False

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Policy":
        """Read a policy file."""
        return cls.parse(Files(spark).read_text(path))

    @classmethod
    def parse(cls, text: str) -> "Policy":
        """Parse a policy from YAML text."""
        rules: dict[tuple[str, str], ColumnTreatment] = {}
        entries, ignore_case = _parse_policy_text(text)
        for table, column, type_name in entries:
            if type_name not in _TYPES:
                raise PolicyError(
                    f"{table}.{column}: unknown type {type_name!r}; use {list(_TYPES)}"
                )
            treatments = {
                _TYPES[type_name],
                rules.get((table, column), _TYPES[type_name]),
            }
            pii_types = {
                treatment.pii_type for treatment in treatments - {AS_FREE_TEXT}
            }
            if len(pii_types) > 1 or treatments == {KEEP, AS_FREE_TEXT}:
                raise PolicyError(f"{table}.{column} has two different types")
            is_text = any(treatment.is_text for treatment in treatments)
            rules[table, column] = ColumnTreatment(next(iter(pii_types), None), is_text)
        return cls(rules, ignore_case)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rules as a new policy file."""
        type_names = {treatment: type_name for type_name, treatment in _TYPES.items()}
        tables: dict[str, dict] = {}
        for (table, column), rule in sorted(self.rules.items()):
            section = tables.setdefault(table, {"columns": []})
            parts = (
                [rule]
                if rule in type_names
                else [ColumnTreatment(rule.pii_type), AS_FREE_TEXT]
            )
            section["columns"] += [
                {"name": column, "type": type_names[part]} for part in parts
            ]
        content = {"ignore_case": self.ignore_case, "tables": tables}
        Files(spark).write_text(path, yaml.safe_dump(content, allow_unicode=True))

    def only(self, tables: Container[str]) -> "Policy":
        """Return the policy restricted to the given tables."""
        rules = {key: rule for key, rule in self.rules.items() if key[0] in tables}
        return replace(self, rules=rules)

    def check(self, tables: Tables) -> None:
        """Validate the rules against the schemas, since a misspelled rule would leave PII exposed."""
        for (table, column), treatment in self.rules.items():
            if table not in tables:
                raise PolicyError(f"unknown table {table!r}")
            schema = tables[table].schema
            variant_paths = VariantPaths(schema)
            parents = variant_paths.holders(variant_paths.inside([column]))
            if any(self.rules.get((table, parent), KEEP) != KEEP for parent in parents):
                raise PolicyError(
                    f"{table}.{column} lies in a column that is treated as a whole"
                )
            if parents or column in StringPaths(schema).paths:
                continue
            is_number = column in CellPaths(schema).numbers
            if column not in schema.names and not is_number:
                raise PolicyError(f"unknown column {table}.{column}")
            if treatment != KEEP and not (is_number and treatment == AS_PHONE):
                raise PolicyError(f"{table}.{column} is not a string column")

    def apply(self, detected: Plan) -> Plan:
        """Return the detected plan with these rules applied as overrides.

        Assigning a PII type preserves a column's TEXT flag. A ``keep`` rule on a nested column also
        applies to every path under it.
        """
        keep_columns = [key for key, rule in self.rules.items() if rule == KEEP]
        overrides = [
            (key[0], path, KEEP)
            for key in keep_columns
            for path in detected.within(*key)
        ]
        for key, rule in self.rules.items():
            preserve_text_flag = (
                bool(rule.pii_type) and detected.treatment(*key).is_text
            )
            with_numbers = rule.pii_type == PHONE and VARIANT_PATH_SEPARATOR in key[1]
            treatment = ColumnTreatment(
                rule.pii_type, rule.is_text or preserve_text_flag, with_numbers
            )
            overrides.append((*key, treatment))
        return Plan([*detected, *overrides])


def _parse_policy_text(text: str) -> tuple[list[tuple[str, str, str]], bool]:
    """Parse YAML text into ``(table, column, type)`` entries and the ``ignore_case`` flag."""
    try:
        document = yaml.load(text, Loader=yaml.BaseLoader)
        if "tables" not in document:
            (document,) = document.values()
        entries = [
            (table, str(rule["name"]), str(rule["type"]))
            for table, section in document["tables"].items()
            for rule in section["columns"]
        ]
        return (
            entries,
            {"true": True, "false": False}[
                document.get("ignore_case", "false").lower()
            ],
        )
    except (yaml.YAMLError, AttributeError, KeyError, TypeError, ValueError) as error:
        raise PolicyError(
            "expected tables, each with columns of a name and a type"
        ) from error
