"""Column expressions for the event log, including predicates for song plays and signed-in users."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.numbers import finite_positive_or_null
from playmart.functions.text import null_if_empty

# The page that the app logs when a song starts.
PLAY_PAGE = "NextSong"


def is_play() -> Column:
    return F.col("page") == PLAY_PAGE


def is_timestamped_play() -> Column:
    return is_play() & F.col("ts").isNotNull()


def is_signed_in() -> Column:
    """Check for a non-empty user id. Signed-out requests have an empty id, which does not identify a user."""
    return F.col("userid") != ""


def signed_in_user_id() -> Column:
    """Return the user id if the user is signed in, otherwise null."""
    return null_if_empty(F.col("userid"))


def is_paid() -> Column:
    return F.col("level") == "paid"


def play_seconds() -> Column:
    """Return the duration of the song played, or null if the app logged a placeholder such as 0 or -1."""
    return finite_positive_or_null(F.col("length"))
