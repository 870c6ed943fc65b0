"""Schema and column roles for customer records."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from staywatch.errors import LayoutError
from staywatch.functions.literals import quoted

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
NUMBER_TYPES = (*INTEGER_TYPES, "float", "double")
RESERVED_NAMES = (
    "split",
    "churned",
    "margin",
    "prediction",
    "p_stay",
    "model_version",
    "fold_no",
    "cost_no",
)


@dataclass(frozen=True)
class RecordLayout:
    """Defines a record's schema and column roles. Columns without a role are features, handled by data type.

    ``fields`` lists the record's (name, type) pairs in order. ``key`` is a unique row ID column that is
    not part of ``fields``. ``total`` is the only numeric feature that may arrive as a string and whose
    missing values are imputed. A record missing any other numeric feature is *incomplete* and is not scored.
    """

    fields: tuple[tuple[str, str], ...]
    key: str = "row_id"
    identifier: str = "customer_id"
    total: str = "total_charges"
    label: str = "churn"
    churned: str = "Yes"
    stayed: str = "No"

    def __post_init__(self) -> None:
        missing_cols = [
            name
            for name in (self.identifier, self.total, self.label)
            if name not in self.columns
        ]
        if missing_cols:
            raise LayoutError(
                f"the record has no column named {', '.join(missing_cols)}"
            )
        if len({name.lower() for name in (self.key, *self.columns)}) <= len(
            self.fields
        ):
            raise LayoutError(
                f"the key {self.key} and the record's columns must all have different names"
            )
        for name, dtype in self.fields:
            if "." in name or "`" in name:
                raise LayoutError(f"column name {name!r} holds a dot or a backtick")
            if name.startswith("_") or name.lower() in RESERVED_NAMES:
                raise LayoutError(
                    f"column name {name} is reserved for columns that jobs add"
                )
            if dtype not in ("string", *NUMBER_TYPES):
                raise LayoutError(f"column {name} is {dtype}, not text or a number")

    @classmethod
    def of_columns(
        cls, columns: Iterable[tuple[str, str]], **roles: str
    ) -> RecordLayout:
        """Build a layout from (name, type) pairs such as ``df.dtypes``. Every column except the key becomes a field."""
        key = roles.get("key", cls.key)
        total = roles.get("total", cls.total)
        return cls(
            tuple(
                (name, "string" if name == total else dtype)
                for name, dtype in columns
                if name != key
            ),
            **roles,
        )

    @property
    def roles(self) -> dict[str, str]:
        """The column roles and both class labels, as keyword arguments for :meth:`of_columns`."""
        return {role: name for role, name in asdict(self).items() if role != "fields"}

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def features(self) -> list[str]:
        return [
            name for name in self.columns if name not in (self.identifier, self.label)
        ]

    @property
    def text_features(self) -> list[str]:
        dtypes = dict(self.fields)
        return [
            name
            for name in self.features
            if dtypes[name] == "string" and name != self.total
        ]

    @property
    def numeric_features(self) -> list[str]:
        return [name for name in self.features if name not in self.text_features]

    @property
    def required_features(self) -> list[str]:
        return [name for name in self.numeric_features if name != self.total]

    def ddl(self, with_label: bool = True) -> str:
        """Return the record schema as a DDL string."""
        selected_fields = [
            (name, dtype)
            for name, dtype in self.fields
            if with_label or name != self.label
        ]
        return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in selected_fields)

    def is_complete(self) -> Column:
        """Return true if every required feature is a finite number. Never null."""
        float_cols = [
            name
            for name in self.required_features
            if dict(self.fields)[name] not in INTEGER_TYPES
        ]
        predicates = [f"{quoted(name)} IS NOT NULL" for name in self.required_features]
        predicates += [
            f"abs({quoted(name)}) < double('Infinity')" for name in float_cols
        ]
        return expr(" AND ".join(predicates) or "true")

    def is_labelled(self) -> Column:
        """Return true if the label exactly matches one of the two classes. Never null."""
        label = col(self.label)
        return label.isNotNull() & label.isin(self.churned, self.stayed)

    def is_usable(self) -> Column:
        """Return true if the record is valid for training or evaluation."""
        return self.is_complete() & self.is_labelled()

    def is_churner(self) -> Column:
        """Return true if the customer is labelled as churned. Never null."""
        return col(self.label).eqNullSafe(self.churned)

    def check(self, df: DataFrame, table_name: str = "the table") -> None:
        """Raise :class:`LayoutError` unless ``df`` has the key and all record columns with compatible types."""
        actual_types = dict(df.dtypes)
        compatible_types = dict.fromkeys(NUMBER_TYPES, NUMBER_TYPES) | dict.fromkeys(
            INTEGER_TYPES, INTEGER_TYPES
        )
        compatible_types |= {
            "string": ("string",),
            "text or a number": ("string", *NUMBER_TYPES),
        }
        expected_types = {
            self.key: "bigint",
            **dict(self.fields),
            self.total: "text or a number",
        }
        mismatches = [
            f"{column} is {actual_types.get(column, 'absent')}, expected {dtype}"
            for column, dtype in expected_types.items()
            if actual_types.get(column) not in compatible_types[dtype]
        ]
        if mismatches:
            raise LayoutError(
                f"{table_name} does not hold the record: {'; '.join(mismatches)}"
            )


SUBSCRIBER = RecordLayout(
    fields=(
        ("customer_id", "string"),
        ("market", "string"),
        ("tariff", "string"),
        ("contract", "string"),
        ("internet", "string"),
        ("payment", "string"),
        ("paperless", "string"),
        ("support_calls", "int"),
        ("tenure", "int"),
        ("monthly_charges", "double"),
        ("total_charges", "string"),
        ("churn", "string"),
    )
)
