"""Label-store jobs over a data folder (``label_cells``, ``label_entities``,
``phone_profiles``). Mutating jobs write the new store to a fresh folder
under the shared checkpoint folder and return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.operators import cells as C
from sieve.operators import dedup as D
from sieve.operators import sms_reports as R
from sieve.operators.search_index import SearchIndex
from sieve.session import scratch_path
from sieve.sources.tables import read_table

# Parameters of the standard label jobs.
HOT_ROW = "8609999999999"
SELECTED_COLUMNS = ("default:tag", "stats:score")
RANGE_START, RANGE_STOP = "8600000", "8600001"
AT_VERSION = 1768953600000
AS_OF_MIN, AS_OF_MAX = 0, 1775001600000
PAGE_START, PAGE_SIZE = "8600", 1000
HITS_OFFSET, HITS_SIZE = 100, 0
NOW_MS = 1782864000000
TTL_MS = 5_184_000_000
EXPORT_VERSION = 1782864000000
PROFILE_COLUMNS = ("tag", "city", "carrier", "score")


def _cells(spark, data_dir):
    return read_table(spark, data_dir, "label_cells")


def _profiles(spark, data_dir):
    return read_table(spark, data_dir, "phone_profiles")


def _entities_in(spark, data_dir):
    return read_table(spark, data_dir, "label_entities")


def _updated_ms():
    return F.unix_millis(F.col("updated_at"))


def _write_read(spark: SparkSession, cells: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    C.write_cells(cells, path)
    return spark.read.parquet(path)


def scan_cells(spark, data_dir):
    return C.scan_cells(_cells(spark, data_dir))


def get_row_history(spark, data_dir, row_key: str = HOT_ROW, family: str = C.DEFAULT_FAMILY):
    return C.get_row_history(_cells(spark, data_dir), row_key, family)


def get_latest_column(spark, data_dir, family: str = C.DEFAULT_FAMILY, qualifier: str = "city"):
    return C.get_latest_column(_cells(spark, data_dir), _profiles(spark, data_dir), family, qualifier)


def select_cell_columns(spark, data_dir, columns=SELECTED_COLUMNS):
    return C.select_cell_columns(_cells(spark, data_dir), columns)


def scan_row_range(spark, data_dir, start: str = RANGE_START, stop: str = RANGE_STOP):
    return C.scan_row_range(_cells(spark, data_dir), start, stop)


def scan_at_version(spark, data_dir, version: int = AT_VERSION):
    return C.scan_at_version(_cells(spark, data_dir), version)


def scan_version_range(spark, data_dir, lo: int = AS_OF_MIN, hi: int = AS_OF_MAX):
    return C.scan_version_range(_cells(spark, data_dir), lo, hi)


def cells_to_entities(spark, data_dir):
    return C.cells_to_entities(_cells(spark, data_dir))


def keys_exist(spark, data_dir):
    return C.keys_exist(_cells(spark, data_dir), _profiles(spark, data_dir).select("phone_id"))


def multi_get(spark, data_dir, family: str = C.DEFAULT_FAMILY, version: int = 0):
    return C.multi_get(_cells(spark, data_dir), _profiles(spark, data_dir), family, version)


def search_entities(spark, data_dir, equals=None, version: int = 0):
    return C.search_entities(_cells(spark, data_dir), {"tag": "VIP"} if equals is None else equals, version)


def page_by_key(spark, data_dir, start_row: str = PAGE_START, page_size: int = PAGE_SIZE):
    return C.page_by_key(_cells(spark, data_dir), start_row, page_size)


def page_search_hits(spark, data_dir, attribute: str = "city",
                     offset: int = HITS_OFFSET, size: int = HITS_SIZE):
    return C.page_search_hits(_cells(spark, data_dir), attribute, offset, size)


def term_counts(spark, data_dir, attribute: str = "tag"):
    return C.term_counts(_cells(spark, data_dir), attribute)


def latest_labels(spark, data_dir):
    return C.latest_labels(_cells(spark, data_dir))


def pairs_to_cells(spark, data_dir):
    return C.pairs_to_cells(_profiles(spark, data_dir), "phone_id", "carrier",
                            C.DEFAULT_FAMILY, "carrier", _updated_ms())


def entities_to_cells(spark, data_dir, family: str = C.DEFAULT_FAMILY):
    return C.entities_to_cells(_entities_in(spark, data_dir), family)


def delete_version(spark, data_dir):
    return C.delete_version(_cells(spark, data_dir), _entities_in(spark, data_dir))


def upsert_cells(spark, data_dir):
    new = C.entities_to_cells(_entities_in(spark, data_dir))
    return _write_read(spark, C.upsert_cells(_cells(spark, data_dir), new), "cells")


def table_to_cells(spark, data_dir):
    return C.table_to_cells(_profiles(spark, data_dir), "phone_id", PROFILE_COLUMNS, _updated_ms())


def label_to_cells(spark, data_dir, qualifier: str = "label", version: int = EXPORT_VERSION):
    return C.pairs_to_cells(_profiles(spark, data_dir), "phone_id", "tag",
                            C.DEFAULT_FAMILY, qualifier, version)


def sets_to_cells(spark, data_dir, qualifier: str = "labels", version: int = EXPORT_VERSION):
    return C.sets_to_cells(_profiles(spark, data_dir), "phone_id", "labels",
                           C.DEFAULT_FAMILY, qualifier, version)


def rewrite_family(spark, data_dir, source: str = "stats", target: str = "archive",
                   version: int = EXPORT_VERSION):
    return C.rewrite_family(_cells(spark, data_dir), source, target, version)


def expire_cells(spark, data_dir, now_ms: int = NOW_MS, ttl_ms: int = TTL_MS):
    return C.expire_cells(_cells(spark, data_dir), now_ms, ttl_ms)


def retain_versions(spark, data_dir, max_versions: int = C.MAX_VERSIONS):
    return C.retain_versions(C.stored_cells(_cells(spark, data_dir)), max_versions)


def compact_label_store(spark, data_dir, now_ms: int = NOW_MS, ttl_ms: int = TTL_MS,
                        max_versions: int = C.MAX_VERSIONS):
    return _write_read(spark, C.compact(_cells(spark, data_dir), now_ms, ttl_ms, max_versions), "cells")


def profile_label_sync(spark, data_dir):
    new = C.table_to_cells(_profiles(spark, data_dir), "phone_id", PROFILE_COLUMNS, _updated_ms())
    return _write_read(spark, C.upsert_cells(_cells(spark, data_dir), new), "cells")


def label_changes(spark, data_dir, old_point: int = AS_OF_MAX, new_point: int = NOW_MS):
    """What systems that follow the label store must apply between two points."""
    return C.label_changes(_cells(spark, data_dir), old_point, new_point)


def label_phones_from_messages(spark, data_dir):
    """Label each phone with the app of its latest accepted message and write
    the merged store to a new location."""
    decided = D.decided_lines(read_table(spark, data_dir, "sms_lines"), read_table(spark, data_dir, "seen_ledger"))
    latest = R.latest_apps(decided)
    new = C.pairs_to_cells(latest, "phone_id", "app_name", C.DEFAULT_FAMILY, "last_app", F.unix_millis("arrived_at"))
    return _write_read(spark, C.upsert_cells(_cells(spark, data_dir), new), "cells")


def entity_search_index(spark, data_dir):
    """Index the label store, bring the index up to date with newly written
    entities, and return its entries."""
    index = SearchIndex(spark, scratch_path(spark, "search-index"))
    index.build(_cells(spark, data_dir))
    index.add_entities(_entities_in(spark, data_dir))
    return index.entries()
