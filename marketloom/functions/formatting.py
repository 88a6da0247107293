"""Number formatting for display. Output is locale-independent and nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, when

from marketloom.functions.numeric import as_column


def format_currency(amount: Column | str) -> Column:
    """Format an amount as dollars, rounded half up to the cent: ``$1,234.50``, ``-$5.50``."""
    # format_number alone would round half to even.
    rounded = as_column(amount).cast("decimal(38,2)")
    return concat(
        when(rounded < 0, "-$").otherwise("$"), format_number(F.abs(rounded), 2)
    )


def format_percent(fraction: Column | str) -> Column:
    """Format a fraction as a percentage, rounded half up to two decimals: 1/32 becomes ``3.13%``."""
    # Scale as a decimal: with a double, an exact half could fall just below the rounding boundary.
    percent = as_column(fraction).cast("decimal(34,18)") * lit(100).cast("decimal(3,0)")
    return concat(format_number(F.round(percent, 2), 2), lit("%"))
