"""Write text files with exact file names, which Spark's built-in writers do not support."""

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from frostline.functions.names import ESCAPE_MARK
from frostline.storage import get_arrow_filesystem, resolve_path, write_atomic

MAX_NAME_BYTES = 255


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each ``csv_text`` to its ``file_name`` in ``folder``, from the executors.

    Files with the same name are overwritten and all others are left in place, so task retries are
    idempotent. Names are preserved, except that characters that would prevent Spark from finding the
    file are escaped; the folder reader unescapes them. If a name is too long, an empty file is written
    under a shortened name, which the jobs then report as skipped.
    """
    # Without a UTF-8 locale, Java cannot open a file whose name is not ASCII.
    ascii_only = (
        files_df.sparkSession._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8"
    )
    target_uri = resolve_path(files_df.sparkSession, folder)
    filesystem, root = get_arrow_filesystem(target_uri)
    filesystem.create_dir(root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = get_arrow_filesystem(target_uri)
        for batch in batches:
            for name, text in zip(batch["file_name"].to_pylist(), batch["csv_text"]):
                if (
                    len((escaped_name := _escape_file_name(name, ascii_only)).encode())
                    <= MAX_NAME_BYTES
                ):
                    write_atomic(filesystem, f"{root}/{escaped_name}", text.as_buffer())
                else:
                    write_atomic(
                        filesystem,
                        f"{root}/{_escape_file_name(_shorten_file_name(name), ascii_only)}",
                        b"",
                    )
            yield batch.select(["file_name"])

    contents_df = files_df.selectExpr("file_name", "coalesce(csv_text, '') AS csv_text")
    contents_df.mapInArrow(write_batches, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def _escape_file_name(name: str, ascii_only: bool) -> str:
    """Escape characters that would hide the file, allow path traversal or be parsed as URI syntax."""

    def escape_match(match: re.Match) -> str:
        return (
            ESCAPE_MARK
            + base64.urlsafe_b64encode(match[0].encode()).decode()
            + ESCAPE_MARK
        )

    unsafe_pattern = r"\A[._]|[/:\0]|~(?=%)|(?<=%)~" + (
        r"|[^\0-\x7f]" if ascii_only else ""
    )
    return re.sub(rf"(?:{unsafe_pattern})+|\A\Z", escape_match, name)


def _shorten_file_name(name: str) -> str:
    return (
        f"{name[:12]}...{hashlib.sha256(name.encode()).hexdigest()[:16]}...{name[-10:]}"
    )
