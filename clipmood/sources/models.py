"""Save, list and load networks stored as rows of Parquet tables under a folder."""

import itertools
import posixpath
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from clipmood.functions.labels import CATEGORIES
from clipmood.operators.network import (
    REGULAR_PREFIX,
    Network,
    batch_networks,
    build_network_name,
)
from clipmood.sources import files
from clipmood.sources.schemas import TABLES, to_ddl
from clipmood.sources.tables import resolve_data_path

# Tables without ``categories`` use the default output order.
NETWORK_SCHEMA = to_ddl({**TABLES["saved_networks"], "categories": "array<int>"})


class NetworkMetadata(NamedTuple):
    """Metadata for a saved network, excluding its weights.

    ``saved_name`` is the subfolder it was saved to, if any. ``name`` is its ``model_name``,
    falling back to ``saved_name`` when several networks share that model name.
    """

    name: str
    model_name: str
    saved_name: str
    layers: tuple[int, ...]
    file: str


# A model name or saved name, a function that filters the list, or ``None`` for all networks.
NetworkSelector = str | Callable[[list[NetworkMetadata]], list[NetworkMetadata]] | None


def regular(listed: list[NetworkMetadata]) -> list[NetworkMetadata]:
    """Select the networks named by the training job, excluding trials."""
    return [meta for meta in listed if meta.model_name.startswith(REGULAR_PREFIX)]


def deepest(listed: list[NetworkMetadata]) -> list[NetworkMetadata]:
    """Select the network with the most layers, breaking ties by name."""
    return sorted(listed, key=lambda meta: (-len(meta.layers), meta.name))[:1]


def list_networks(spark: SparkSession, path: str) -> list[NetworkMetadata]:
    """Recursively list the networks under a path, sorted by name, without reading weights."""
    path = resolve_data_path(spark, path)
    rows = (
        _read_networks(spark, path)
        .select("model_name", "layers", "_metadata.file_path")
        .collect()
    )
    root = files.absolute_path(spark, path)
    name_counts = Counter(row.model_name for row in rows)
    listed = []
    for model_name, layers, file in rows:
        saved_name = posixpath.dirname(
            posixpath.relpath(unquote(urlparse(file).path), root)
        )
        name = model_name if name_counts[model_name] == 1 else saved_name or model_name
        listed.append(
            NetworkMetadata(name, model_name, saved_name, tuple(layers), file)
        )
    return sorted(listed)


def load_networks(
    spark: SparkSession, path: str, selector: NetworkSelector = None
) -> list[Network]:
    """Load the selected networks, sorted by name. A network selected by name takes that name."""
    selected = _select_networks(list_networks(spark, path), selector)
    if not selected:
        reason = (
            f"unknown model {selector!r}" if isinstance(selector, str) else "no model"
        )
        raise ValueError(f"{reason} in {path}")
    if len({meta.name for meta in selected}) < len(selected):
        saved_names = sorted(meta.saved_name for meta in selected)
        raise ValueError(
            f"several models in {path} have the same name; they are {saved_names}"
        )

    networks_df = _read_networks(spark, resolve_data_path(spark, path))
    networks_df = networks_df.withColumn(
        "model_name", concat("_metadata.file_path", "model_name")
    )

    def load_batch(batch: Sequence[NetworkMetadata]) -> list[Network]:
        names_by_key = {meta.file + meta.model_name: meta.name for meta in batch}
        pruned_df = networks_df.filter(
            col("_metadata.file_path").isin([meta.file for meta in batch])
        )
        loaded = collect_networks(
            pruned_df.filter(col("model_name").isin(*names_by_key))
        )
        return [network._replace(name=names_by_key[network.name]) for network in loaded]

    networks = itertools.chain.from_iterable(map(load_batch, batch_networks(selected)))
    return sorted(networks, key=lambda network: network.name)


def collect_networks(df: DataFrame) -> list[Network]:
    """Collect a small ``NETWORK_SCHEMA`` DataFrame to the driver as ``Network`` objects."""
    columns = (
        df.select("model_name", "layers", "categories", "weights").toArrow().columns
    )
    rows = zip(
        *[column.to_pylist() for column in columns[:-1]], columns[-1], strict=True
    )
    return [
        Network(
            name,
            tuple(layers),
            weights.values.to_numpy(),
            tuple(categories or CATEGORIES),
        )
        for name, layers, categories, weights in rows
    ]


def network_to_df(spark: SparkSession, network: Network) -> DataFrame:
    row = {
        "model_name": [network.name],
        "layers": [network.layers],
        "weights": [network.weights],
        "categories": [network.categories],
    }
    return spark.createDataFrame(pa.table(row), NETWORK_SCHEMA)


def make_unique_saved_name(
    spark: SparkSession, folder: str, network: Network, accuracy: float
) -> str:
    """Return ``mlp_layers<sizes>_ac_<accuracy>``, with a version suffix if it already exists."""
    name = f"{build_network_name(network.layers)}_ac_{np.format_float_positional(accuracy, trim='0')}"
    candidates = itertools.chain(
        [name], (f"{name}_v{version}" for version in itertools.count(2))
    )
    return next(
        name for name in candidates if not files.exists(spark, f"{folder}/{name}")
    )


def save_network(spark: SparkSession, network: Network, path: str) -> None:
    network_to_df(spark, network).write.parquet(path)


def _read_networks(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(NETWORK_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def _select_networks(
    listed: list[NetworkMetadata], selector: NetworkSelector
) -> list[NetworkMetadata]:
    if not isinstance(selector, str):
        return selector(listed) if selector else listed
    matches = [meta for meta in listed if selector in (meta.name, meta.saved_name)]
    matches = matches or [meta for meta in listed if meta.model_name == selector]
    return [meta._replace(name=selector) for meta in matches]
