"""Path parsing for lake layouts ``/projects/<project>/data/<zone>/<dataset>/...``.

Everything here is a column expression, so listings of millions of files are
parsed by executors.  Paths may be full URIs (``hdfs://host:port/...``); the
scheme and authority are removed before any segment is read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?(?=/)"
# Project roots may sit below a mount point (``/mnt/lake/projects/...``).
_ROOT = r"^.*?/projects/"


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def strip_authority(path: Column) -> Column:
    """``hdfs://host:8020/projects/p/x`` -> ``/projects/p/x``; plain paths unchanged."""
    return F.regexp_replace(path, _SCHEME_AUTHORITY, "")


def clean_root(root: Column) -> Column:
    """A manifest line as a root: trimmed of spaces, without scheme, authority
    or one trailing slash; null when nothing is left."""
    p = strip_authority(F.trim(root))
    p = F.regexp_replace(p, "/$", "")
    return _nonempty(p)


def project_of(path: Column) -> Column:
    """The segment right after the first ``/projects/`` of the path, else null."""
    return _nonempty(F.regexp_extract(strip_authority(path), _ROOT + r"([^/]+)", 1))


def project_of_root(root: Column) -> Column:
    """Third ``/``-separated segment of a manifest root that starts with ``/projects/``."""
    p = strip_authority(F.trim(root))
    return F.when(p.startswith("/projects/"), _nonempty(F.get(F.split(p, "/"), 2)))


def path_tag(path: Column) -> Column:
    """``<zone>/<first directory below the zone>``, or ``<zone>/<file>`` for a
    file directly in the zone; null for shorter paths."""
    m = _ROOT + r"[^/]+/data/([^/]+)/([^/]+)"
    p = strip_authority(path)
    return F.when(p.rlike(m), F.concat_ws("/", F.regexp_extract(p, m, 1),
                                          F.regexp_extract(p, m, 2)))


def top_of(path: Column) -> Column:
    """A path up to the first directory or file below its zone; the directory of a
    file that lies outside of projects."""
    return F.coalesce(_nonempty(F.regexp_extract(path, r"^.*?/projects/[^/]+/data/[^/]+/[^/]+", 0)),
                      directory_of(path))


def below_directory(path: Column, directory: str) -> Column:
    """The part of a path below ``directory``; either may have a scheme and authority."""
    start = F.concat(F.rtrim(F.lit(directory), F.lit("/")), F.lit("/"))
    return F.substr(strip_authority(path), F.length(strip_authority(start)) + 1)


def below_zone(path: Column, zone: str | None = "clean") -> Column:
    """The part of a path below ``/projects/<p>/data/<zone>/``; null outside it."""
    z = "[^/]+" if zone is None else rf"\Q{zone}\E"
    return _nonempty(F.regexp_extract(strip_authority(path),
                                      _ROOT + rf"[^/]+/data/{z}/(.+)$", 1))


def file_name(rel: Column) -> Column:
    return F.regexp_extract(rel, r"[^/]*$", 0)


def directory_of(rel: Column) -> Column:
    """Directory part of a relative path; empty string for a root-level file."""
    return F.regexp_extract(rel, r"^(.*)/[^/]*$", 1)


def has_hidden_dir(rel: Column) -> Column:
    """True when a directory of the relative path starts with ``_`` or ``.``
    (``_temporary``, ``.spark-staging``); Spark's listing skips those."""
    return rel.rlike(r"(^|/)[_.][^/]*/")


def strip_partitions(directory: Column) -> Column:
    """Remove trailing ``key=value`` directories."""
    return F.regexp_replace(directory, r"(^|/)[^/]*=[^/]*(/[^/]*=[^/]*)*$", "")


def dataset_of(rel: Column) -> Column:
    """Dataset directory of a file, relative to the zone.

    Drop the file name, then trailing ``key=value`` directories, then one
    trailing ``data`` directory (the wrapped layout) unless nothing would be
    left.  Root-level files belong to no dataset (null).
    """
    d = strip_partitions(directory_of(rel))
    d = F.regexp_replace(d, r"/data$", "")
    return _nonempty(d)


def is_wrapped(rel: Column) -> Column:
    """True when the file lies under ``<dataset>/data/`` (possibly partitioned)."""
    return strip_partitions(directory_of(rel)).rlike(r"/data$")


def is_partitioned(rel: Column) -> Column:
    return directory_of(rel).rlike(r"(^|/)[^/]*=[^/]*$|(^|/)[^/]*=[^/]*/")


def partition_values(rel: Column) -> Column:
    """``array<struct<pos:int,key:string,value:string>>`` of the file's
    ``key=value`` directories, in path order."""
    parts = F.filter(F.split(directory_of(rel), "/"), lambda s: s.contains("="))
    return F.transform(parts, lambda s, i: F.struct(
        i.alias("pos"),
        F.substring_index(s, "=", 1).alias("key"),
        F.substr(s, F.instr(s, "=") + 1).alias("value")))


def partition_value(rel: Column, key: str) -> Column:
    """Value of one ``key=value`` directory of the file, or null."""
    return _nonempty(F.regexp_extract(directory_of(rel), rf"(?:^|/){key}=([^/]*)", 1))


def uri_to_path(uri: Column) -> Column:
    """Undo the percent-encoding of file URIs (``_metadata.file_path`` writes a
    space as ``%20``) so they equal listing paths; ``+`` stays ``+``."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
