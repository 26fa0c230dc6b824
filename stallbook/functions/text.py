"""Expressions for normalizing identifiers and manually entered spreadsheet cells."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    date_add,
    floor,
    lit,
    octet_length,
    sha2,
    split,
    trim,
    upper,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from stallbook.schemas import DATE, BIGINT
from stallbook.settings import DEFAULTS, Settings

_DIGEST_LENGTH = 64
# Spreadsheets store a date as the number of days since this epoch.
_SPREADSHEET_EPOCH = date(1899, 12, 30)


def listing_id(item_id: Column | str, settings: Settings = DEFAULTS) -> Column:
    """Strip the site code letters, in any order, from both ends of an item id."""
    return btrim(item_id, lit(settings.site_letters))


def tidied(text: Column | str) -> Column:
    """Trim and uppercase manually entered text for comparison."""
    return upper(trim(text))


def split_comma_list(list_col: Column | str) -> Column:
    """Split a comma-separated list, keeping empty items."""
    return split(list_col, ",")


def list_key(list_col: str) -> Column:
    """Return a short key for a list. Long lists are hashed so that exploding does not copy them once per item."""
    return when(octet_length(list_col) < _DIGEST_LENGTH, col(list_col)).otherwise(
        sha2(list_col, 256)
    )


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to `data_type`. Non-numeric text in numeric columns and fractions in integer columns become null."""
    if data_type == BIGINT:
        number = cell.try_cast(DecimalType(38, 18))
        return when(number == floor(number), number.try_cast(BIGINT))
    if data_type == DATE:
        serial_date = date_add(
            lit(_SPREADSHEET_EPOCH), cell.try_cast("double").try_cast("int")
        )
        return coalesce(serial_date, cell.try_cast(DATE))
    return cell.try_cast(data_type)
