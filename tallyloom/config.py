"""Load the TOML config file, which defines input sources, output locations and streaming settings.

See `settings.example.toml` for all keys. `${NAME}` in a value expands to that environment
variable, so passwords can be kept out of the file.
"""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from tallyloom.sources import (
    DatabaseTable,
    Inputs,
    KafkaCluster,
    KafkaTopic,
    ParquetTable,
)
from tallyloom.sources.inputs import Source
from tallyloom.streaming import StreamSettings

_SECTIONS = {"inputs", "outputs", "kafka"}


def load_config(path: str | os.PathLike) -> tuple[Inputs, StreamSettings]:
    config = _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))
    if unknown := sorted(set(config) - _SECTIONS):
        raise ValueError(f"unknown sections in {path}: {', '.join(unknown)}")
    try:
        kafka = KafkaCluster(**config["kafka"]) if "kafka" in config else None
        return _parse_inputs(config.get("inputs", {}), kafka), _parse_stream_settings(
            config.get("outputs", {}), kafka
        )
    except TypeError as error:
        raise ValueError(f"unknown or missing entry in {path}: {error}") from error


def _parse_inputs(section: Mapping[str, Any], kafka: KafkaCluster | None) -> Inputs:
    sources = {
        name: _parse_source(entry, kafka)
        for name, entry in section.items()
        if isinstance(entry, dict)
    }
    return Inputs(
        sources=sources,
        **{name: entry for name, entry in section.items() if name not in sources},
    )


def _parse_source(
    source_config: Mapping[str, Any], kafka: KafkaCluster | None
) -> Source:
    if "topic" in source_config:
        return KafkaTopic(_require_kafka(kafka), **source_config)
    return (
        DatabaseTable(**source_config)
        if "url" in source_config
        else ParquetTable(**source_config)
    )


def _parse_stream_settings(
    section: Mapping[str, Any], kafka: KafkaCluster | None
) -> StreamSettings:
    options = dict(section)
    options["kafka"] = _require_kafka(kafka) if options.get("kafka") else None
    if "sales_table" in options:
        options["sales_table"] = DatabaseTable(**options["sales_table"])
    return StreamSettings(**options)


def _require_kafka(kafka: KafkaCluster | None) -> KafkaCluster:
    if kafka is None:
        raise ValueError("reading or writing topics needs a [kafka] section")
    return kafka


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _expand_env_vars(entry) for name, entry in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(mention: re.Match) -> str:
    if mention[1] not in os.environ:
        raise ValueError(f"the environment variable {mention[1]} is not set")
    return os.environ[mention[1]]
