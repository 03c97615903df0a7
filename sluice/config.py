"""Rules of a dataset: keys, defaults and the curated column list.

One frozen object carries every name the operators need, so two datasets
with different rules can run in the same session without sharing state.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SalesRules:
    """Column rules of a dataset; the defaults are those of the daily order deliveries.

    ``defaults`` are the constants a measure takes when a folder lacks its
    column (a NULL cell is never filled). ``required`` columns must be in
    every folder; ``first_required`` must also be in the folder that creates
    the table. Without a ``rate`` there is no ``final_price``. ``infer`` gives
    text columns the form that reading with type inference gives them; without
    it they are stored as delivered.
    """

    dataset: str = "sales"
    key: str = "order_id"
    batch_column: str = "sale_date"
    # Constant used for a measure whose column a folder lacks.
    defaults: tuple[tuple[str, float], ...] = (
        ("quantity", 1.0),
        ("price", 0.0),
        ("discount_percent", 1.0),
        ("discount_amount", 1.0),
    )
    # Measures parsed as double; total has no default.
    measures: tuple[str, ...] = ("quantity", "price", "total", "discount_percent", "discount_amount")
    required: tuple[str, ...] = ("order_id", "total", "order_date", "ship_date")
    first_required: tuple[str, ...] = ("customer_id", "product", "category")
    # Text columns whose values pass through unchanged.
    text_columns: tuple[str, ...] = ("customer_id", "product", "category")
    date_columns: tuple[str, ...] = ("order_date", "ship_date")
    total: str | None = "total"
    rate: str | None = "discount_percent"
    infer: bool = True
    # The nine columns of the curated (gold) history, in published order.
    gold_columns: tuple[str, ...] = (
        "order_id", "customer_id", "product", "category", "quantity",
        "price", "total", "order_date", "sale_date",
    )
    # A folder is a batch if its name has this shape and, read in this format, is a real day.
    folder_shape: str = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
    folder_format: str = "d-M-yyyy"
    label_format: str = "dd-MM-yyyy"
    marker_prefix: str = "markers/sales_loaded/"
    marker_suffix: str = ".marker"
    # Longest text the warehouse accepts, in characters.
    max_text: int = 255

    @property
    def default_map(self) -> dict[str, float]:
        return dict(self.defaults)

    @property
    def delivered(self) -> tuple[str, ...]:
        """Columns that come from the files, in stored order."""
        return (self.key, *self.text_columns, *self.measures, *self.date_columns)

    @property
    def derived(self) -> tuple[str, ...]:
        """Columns that the cleaning adds, in stored order."""
        price = ("final_price",) if self.rate else ()
        return ("file_path", self.batch_column, *price, "year", "month", "day")

    @property
    def stored(self) -> tuple[str, ...]:
        """Columns of the current-state table; those that arrive later follow them."""
        return (*self.delivered, *self.derived)

    def type_of(self, column: str) -> str:
        """The type in which a column is stored."""
        numbers = {self.key: "bigint", self.batch_column: "date", "year": "int", "month": "int", "day": "int"}
        return numbers.get(column, "double" if column in (*self.measures, "final_price") else "string")


SALES = SalesRules()
