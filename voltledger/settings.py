"""Application settings, loaded from a TOML file."""

import tomllib
from dataclasses import dataclass, fields
from pathlib import Path

from voltledger.operators.quality import DEFAULT_RULES, ValidationRules
from voltledger.sources.download import DEFAULT_PAGING, PagingConfig


@dataclass(frozen=True)
class PathSettings:
    """Input and output paths. Each may be any URI accessible to Spark."""

    inbox: str
    table: str
    findings: str
    reports: str


@dataclass(frozen=True)
class StorageSettings:
    """The fact table's file format: ``parquet``, ``orc``, or another format Spark supports."""

    table_format: str = "parquet"


@dataclass(frozen=True)
class FeedSettings:
    """Paginated feed settings. If ``resource_ids`` is empty, only the inbox is loaded."""

    url: str = ""
    resource_ids: tuple[str, ...] = ()
    timeout_seconds: float = 60


@dataclass(frozen=True)
class LoadSettings:
    """Options for :func:`voltledger.jobs.load.merged_feeds`."""

    require_complete_feed: bool = True
    trim_distributors: bool = False


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for all commands, with one attribute per TOML section."""

    paths: PathSettings
    feed: FeedSettings = FeedSettings()
    paging: PagingConfig = DEFAULT_PAGING
    load: LoadSettings = LoadSettings()
    rules: ValidationRules = DEFAULT_RULES
    storage: StorageSettings = StorageSettings()


_SECTION_TYPES = {section.name: section.type for section in fields(Settings)}


def read_settings(path: str) -> Settings:
    """Read a settings file. Unknown sections or keys raise an error instead of being ignored."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    try:
        return Settings(
            **{name: _parse_section(name, values) for name, values in config.items()}
        )
    except (KeyError, TypeError) as exc:
        raise ValueError(f"{path} has an unknown or missing setting: {exc}") from exc


def _parse_section(name: str, values: dict) -> object:
    tuple_values = {
        key: tuple(value) for key, value in values.items() if isinstance(value, list)
    }
    return _SECTION_TYPES[name](**(values | tuple_values))
