"""Read text files into DataFrames with source file metadata."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from reelmill.functions.sql import alias_expressions, quoted
from reelmill.functions.text import is_blank, without_carriage_return
from reelmill.sources import hidden_files
from reelmill.storage.scratch import Scratch

Reader = DataFrameReader | DataStreamReader
Folders = str | list[str]

# Spark reports URI-encoded file names. Escape "+" so that url_decode does not turn it into a space.
_VISIBLE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
_FILE_NAME = f"{hidden_files.original_name_sql(_VISIBLE_NAME)} AS file_name"
_SPLIT = "struct(_metadata.file_path, _metadata.file_block_start) AS split"


def get_folders_with_hidden_files(
    spark: SparkSession, folder: str, mask: str
) -> list[str]:
    """Return `folder`, plus a scratch folder with copies of any matching files Spark would skip."""
    hidden_names = hidden_files.list_hidden_files(spark, folder, mask)
    if not hidden_names:
        return [folder]
    staging_folder = Scratch(spark, "hidden-files").folder
    hidden_files.copy_with_visible_names(spark, folder, hidden_names, staging_folder)
    return [folder, staging_folder]


def read_lines(reader: Reader, folders: Folders, mask: str) -> DataFrame:
    """Return `file_name`, `line` and `split` for each non-blank line of the matching files.

    Pass `spark.read` or `spark.readStream`. Large files are read in parallel, by input split.
    """
    raw_df = reader.text(
        folders, lineSep="\n", pathGlobFilter=hidden_files.visible_glob(mask)
    )
    line_expr = f"{without_carriage_return('value')} AS line"
    return raw_df.selectExpr(_FILE_NAME, _SPLIT, line_expr).filter(
        f"NOT {is_blank('line')}"
    )


def read_whole_files(
    spark: SparkSession, folders: Folders, mask: str, max_bytes: int
) -> DataFrame:
    """Return one row of `file_name` and `content` per matching file of at most `max_bytes`."""
    files_df = spark.read.text(
        folders, wholetext=True, pathGlobFilter=hidden_files.visible_glob(mask)
    )
    small_files_df = files_df.filter(f"_metadata.file_size <= {max_bytes}")
    return small_files_df.selectExpr(_FILE_NAME, "value AS content")


def read_chunks(
    spark: SparkSession,
    folders: Folders,
    mask: str,
    threshold_bytes: int,
    delimiter: str,
    delimiters_per_chunk: int,
) -> DataFrame | None:
    """Read matching files larger than `threshold_bytes` as chunks; return None if there are none.

    Each chunk has its `content` and a sortable `position`. Every chunk ends with the `delimiter`
    character, which is appended if the file does not end with it.
    """
    raw_df = spark.read.text(
        folders, lineSep=delimiter, pathGlobFilter=hidden_files.visible_glob(mask)
    )
    large_files_df = raw_df.filter(f"_metadata.file_size > {threshold_bytes}")
    if large_files_df.isEmpty():
        return None
    tokens_df = with_position(large_files_df.selectExpr(_FILE_NAME, _SPLIT, "value"))
    chunk_expr = _position_sql("position", f"position.row div {delimiters_per_chunk}")
    sorted_tokens = "sort_array(collect_list(struct(position.row, value))).value"
    content_expr = (
        f"array_join({sorted_tokens}, {quoted(delimiter)}) || {quoted(delimiter)}"
    )
    return tokens_df.groupBy("file_name", *alias_expressions(position=chunk_expr)).agg(
        *alias_expressions(content=content_expr)
    )


def with_position(lines_df: DataFrame) -> DataFrame:
    """Replace `split` with `position`, a struct that sorts a file's lines in their original order.

    A task reads its input split sequentially, so numbering the rows needs no shuffle and the order
    is deterministic across task retries.
    """
    position_expr = _position_sql("split", "monotonically_increasing_id()")
    return lines_df.selectExpr("*", f"{position_expr} AS position").drop("split")


def get_first_line(lines_df: DataFrame) -> str | None:
    """Return the first line by file name and position, without reading any later files."""
    file_names = (unquote(uri.rpartition("/")[2]) for uri in lines_df.inputFiles())
    for file_name in sorted(map(hidden_files.original_name, file_names)):
        file_lines_df = with_position(
            lines_df.filter(f"file_name = {quoted(file_name)}")
        )
        if first_row := file_lines_df.orderBy("position").first():
            return first_row.line
    return None


def _position_sql(split_col: str, row_expr: str) -> str:
    return f"struct({split_col}.file_path, {split_col}.file_block_start, {row_expr} AS row)"
