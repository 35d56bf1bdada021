"""Loaders for the CLI's two optional config files: source connections and the tariff."""

import json
import os
from collections.abc import Mapping
from decimal import Decimal
from pathlib import Path

from tiffin.functions.bands import Band
from tiffin.operators.quality import OnViolation, Quarantine
from tiffin.sources import feeds
from tiffin.sources.documents import connector_reader, document_reader
from tiffin.sources.feeds import Feed, Reader
from tiffin.sources.relational import relational_reader
from tiffin.sources.rest import HttpEndpoint, paged_reader
from tiffin.warehouse import records, staging
from tiffin.warehouse.marts import Tariff
from tiffin.warehouse.store import Warehouse


def read_tariff(path: str | Path) -> Tariff:
    """Read a tariff from a JSON object with any subset of its fields. Numbers are parsed as exact decimals."""
    fields = json.loads(
        Path(path).read_text(encoding="utf-8"), parse_float=Decimal, parse_int=Decimal
    )
    if "bands" in fields:
        fields["bands"] = tuple(Band(**band) for band in fields["bands"])
    return Tariff(**fields)


def read_connections(
    path: str | Path, warehouse: Warehouse, on_violation: OnViolation
) -> dict[Feed, Reader]:
    """Build staging readers from a JSON object that maps feed names to connection settings.

    Settings are JDBC options for the bonus system, an export `path` or a connector's `format` and `options`
    for the order system, and `url` and `headers` for the delivery system. Environment variables (`$NAME`) are
    expanded, so secrets can stay out of the file.
    """
    feeds_by_name = {feed.name: feed for feed in feeds.ALL_FEEDS}
    connections = json.loads(
        Path(path).read_text(encoding="utf-8"), object_hook=_expand_env_vars
    )
    if unknown := connections.keys() - feeds_by_name.keys():
        raise ValueError(f"{path} names unknown feeds: {', '.join(sorted(unknown))}")
    return {
        feeds_by_name[name]: _build_reader(
            warehouse, feeds_by_name[name], settings, on_violation
        )
        for name, settings in connections.items()
    }


def _expand_env_vars(settings: dict) -> dict:
    return {
        name: os.path.expandvars(value) if isinstance(value, str) else value
        for name, value in settings.items()
    }


def _build_reader(
    warehouse: Warehouse, feed: Feed, settings: Mapping, on_violation: OnViolation
) -> Reader:
    spark = warehouse.spark
    if feed in feeds.BONUS_SYSTEM:
        return relational_reader(spark, feed, settings)
    if feed in feeds.ORDER_SYSTEM and "format" in settings:
        return connector_reader(
            spark, feed, settings["format"], settings.get("options", {})
        )
    if feed in feeds.ORDER_SYSTEM:
        quarantine = Quarantine(
            spark, warehouse.path(staging.LOADS[feed].spec, "_unparsable")
        )
        # Staging stores the full document, so the other fields do not need to be parsed.
        return document_reader(
            spark, feed, settings["path"], on_violation, quarantine, fields=()
        )
    window = records.DELIVERY_WINDOW if feed is feeds.DELIVERY_FEED else None
    return paged_reader(spark, HttpEndpoint(**settings), window=window)
