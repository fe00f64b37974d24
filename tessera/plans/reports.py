"""The views and reports offered to people who write their own queries."""

from __future__ import annotations

from tessera.operators.reports import Report, View
from tessera.plans.epidemic import running_vaccinations_query
from tessera.plans.sales import detail_query
from tessera.sources.tables import table_path


def offered(data_dir: str) -> list[View | Report]:
    """What is offered over the tables in ``data_dir``."""
    detail = detail_query(data_dir)
    return [
        View("sales_detail", detail),
        View("epi_vaccination_view", running_vaccinations_query(data_dir)),
        Report(
            "customer_orders",
            f"SELECT * FROM ({detail}) d WHERE d.customer_id = customer_orders.customer_id",
            ("customer_id BIGINT",),
        ),
        Report(
            "vaccinations_since",
            f"SELECT DISTINCT v.* FROM parquet.`{table_path(data_dir, 'epi_vaccinations')}` v"
            " WHERE lower(v.continent) = lower(vaccinations_since.continent) AND v.date > vaccinations_since.after",
            ("continent STRING", "after TIMESTAMP_NTZ"),
        ),
    ]
