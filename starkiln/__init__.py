"""A sales warehouse on Spark: from raw CRM and ERP extracts to a star schema and its reports."""

from starkiln.analyses import run_analysis
from starkiln.jobs.bronze import load_bronze, restart_bronze
from starkiln.jobs.gold import publish_gold, publish_view, published_star
from starkiln.jobs.quality import run_quality_checks
from starkiln.jobs.refresh import refresh_warehouse
from starkiln.jobs.runs import LoadError, run_log
from starkiln.jobs.setup import create_layers
from starkiln.jobs.silver import load_silver
from starkiln.session import build_session
from starkiln.sources.warehouse import Warehouse

__all__ = [
    "LoadError",
    "Warehouse",
    "build_session",
    "create_layers",
    "load_bronze",
    "load_silver",
    "publish_gold",
    "publish_view",
    "published_star",
    "refresh_warehouse",
    "restart_bronze",
    "run_analysis",
    "run_log",
    "run_quality_checks",
]
