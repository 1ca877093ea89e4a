"""Where a run reads its base tables and keeps the files of what it publishes.

A :class:`Workspace` bundles the caller's ``SparkSession``, a root folder on
shared storage for target files and stream checkpoints, and a
:class:`~stepline.naming.NameMap` from config names to Spark identifiers.  It
also records which config names are *base tables*: tables that exist before a
pipeline runs and that any step may read.  ``published`` lists the folders that this
workspace has pointed each stored target at, the oldest first.
"""

from __future__ import annotations

import hashlib
import re
import threading
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stepline import files
from stepline.naming import NameMap, quote_identifier, sql_string

# Holds the catalog entries of base tables that are registered by path.
SOURCE_DATABASE = "stepline_sources"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate files.

    This is the folder named by ``spark.checkpoint.dir`` (the session's
    checkpoint directory).  Only a session whose executors are threads of this
    process may leave it unset; files then go to Spark's warehouse folder.
    """
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) only expose settings.
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master", "")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def session_settings(spark: SparkSession) -> dict[str, str]:
    """The settings of this session that a new session of the same application would not have."""
    fresh = spark.newSession().conf.getAll
    return {k: v for k, v in spark.conf.getAll.items() if fresh.get(k) != v and spark.conf.isModifiable(k)}


def sibling_session(spark: SparkSession, settings: dict[str, str] | None = None) -> SparkSession:
    """A session with the same catalog and settings, but its own temporary views.

    Reading all settings takes longer than opening a session, so a caller that opens many
    passes the :func:`session_settings` it read once.
    """
    sibling = spark.newSession()
    for key, value in (session_settings(spark) if settings is None else settings).items():
        sibling.conf.set(key, value)
    return sibling


# Catalog entries of declared base tables, shared by the workspaces of one session:
# (session, path, streamable) -> Spark identifier.
_SHARED_BASE_TABLES: dict[tuple[int, str, bool], str] = {}
_SHARED_LOCK = threading.Lock()


@dataclass
class Workspace:
    spark: SparkSession
    root: str
    names: NameMap = field(default_factory=NameMap)
    base_tables: dict[str, str] = field(default_factory=dict)
    published: dict[str, list[str]] = field(default_factory=dict)
    _pending: dict[str, tuple[str, str, bool]] = field(default_factory=dict, repr=False)
    _lock: threading.RLock = field(default_factory=threading.RLock, repr=False)

    @classmethod
    def fresh(cls, spark: SparkSession, root: str | None = None, catalogs: dict[str, str] | None = None) -> "Workspace":
        """A workspace with its own databases and folder, apart from any other run."""
        tag = uuid.uuid4().hex[:10]
        base = (root or shared_folder(spark)).rstrip("/")
        names = NameMap(catalogs=catalogs or {"main": "spark_catalog"}, schema_prefix=f"r{tag}_")
        return cls(spark=spark, root=f"{base}/stepline-{tag}", names=names)

    def isolated(self, label: str, settings: dict[str, str] | None = None) -> "Workspace":
        """A child workspace with the same base tables, but its own target databases and temporary views.

        ``settings`` are those of its session; by default they are read from this one.
        """
        self.register_pending()
        tag = uuid.uuid4().hex[:8]
        names = NameMap(catalogs=self.names.catalogs, schema_prefix=f"{self.names.schema_prefix}{tag}_")
        session = sibling_session(self.spark, settings)
        return Workspace(session, f"{self.root}/{label}-{tag}", names, dict(self.base_tables))

    # -- base tables -------------------------------------------------------

    def ensure_database(self, name: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.names.database(name)}")

    def declare_base_table(self, name: str, path: str, *, streamable: bool = False) -> None:
        """Like :meth:`register_base_table`, but the catalog entry is made on first use.

        Workspaces of one session that declare the same path share one
        external catalog entry; it is refreshed on reuse, so a read lists the
        folder's current files.
        """
        with self._lock:
            self._pending[name.strip().lower()] = (name, path, streamable)

    def register_pending(self) -> None:
        """Make the catalog entries of every declared base table now."""
        with self._lock:
            for key in list(self._pending):
                self._register_declared(key)

    def base_table_names(self) -> list[str]:
        """The lower-cased config names of all base tables."""
        with self._lock:
            return sorted({*self.base_tables, *self._pending})

    def is_base_table(self, name: str) -> bool:
        key = name.lower()
        with self._lock:
            return key in self.base_tables or key in self._pending

    def base_table(self, name: str) -> str | None:
        """The Spark identifier of base table ``name`` (any letter case), or None."""
        key = name.lower()
        with self._lock:
            if key in self._pending:
                self._register_declared(key)
            return self.base_tables.get(key)

    def catalog_table(self, name: str) -> str | None:
        """The Spark identifier of a table that the catalog holds under this very name, or None.

        Missing parts of the name are the session's current ones.  Temporary views do not
        count, as another pipeline may have left them.
        """
        parts = name.split(".")
        if len(parts) > 3 or "" in parts:
            return None
        defaults = [self.spark.catalog.currentCatalog(), self.spark.catalog.currentDatabase()]
        catalog, database, table = [*defaults[: 3 - len(parts)], *parts]
        catalog = self.names.catalogs.get(catalog.lower(), catalog)
        ident = ".".join(map(quote_identifier, (catalog, database, table)))
        try:
            return ident if self.spark.catalog.tableExists(ident) else None
        except AnalysisException:
            return None

    def _register_declared(self, key: str) -> None:
        declared, path, streamable = self._pending.pop(key)
        shared_key = (id(self.spark), path, streamable)
        with _SHARED_LOCK:
            ident = _SHARED_BASE_TABLES.get(shared_key)
            if ident is not None and self.spark.catalog.tableExists(ident):
                self.spark.catalog.refreshTable(ident)
                self.base_tables[key] = ident
                return
            _SHARED_BASE_TABLES[shared_key] = self._register(declared, path, streamable)

    def register_base_table(self, name: str, path: str, *, streamable: bool = False) -> str:
        """Make the Parquet data at ``path`` readable as config table ``name``.

        The table is external: its files stay where they are.  A stream source
        must be a folder, so with ``streamable`` a single file is registered
        through its folder and a glob filter that selects just that file.

        The catalog entry lies in a database of this library's own, so no table of
        the same name is touched.
        """
        with self._lock:
            self._pending.pop(name.strip().lower(), None)
            return self._register(name, path, streamable)

    def _register(self, name: str, path: str, streamable: bool) -> str:
        database = f"spark_catalog.{quote_identifier(SOURCE_DATABASE)}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        place = hashlib.sha256(f"{name}|{path}|{streamable}".encode()).hexdigest()[:16]
        ident = f"{database}.{quote_identifier(f'source_{place}')}"
        options = ""
        location = path
        if streamable and not files.is_directory(self.spark, path):
            location, file_name = files.parent_and_name(path)
            options = f"OPTIONS (pathGlobFilter {sql_string(file_name)}) "
        self.spark.sql(f"DROP TABLE IF EXISTS {ident}")
        self.spark.sql(f"CREATE TABLE {ident} USING parquet {options}LOCATION {sql_string(location)}")
        self.base_tables[name.strip().lower()] = ident
        return ident

    def adopt_base_table(self, name: str) -> str:
        """Declare an already registered table ``name`` a base table of this workspace."""
        ident = self.names.table(name)
        self.base_tables[name.strip().lower()] = ident
        return ident

    def table(self, name: str) -> DataFrame:
        """Batch read of config table ``name``: a base table or a published target."""
        return self.spark.read.table(self.base_table(name) or self.names.table(name))

    # -- target files ------------------------------------------------------

    def target_folder(self, name: str) -> str:
        return f"{self.root}/tables/{self.names.storage_suffix(name)}"

    def checkpoint_folder(self, name: str) -> str:
        return f"{self.root}/checkpoints/{self.names.storage_suffix(name)}"
