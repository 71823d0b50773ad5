"""Serving data subject access requests from a store that holds no sensitive plaintext."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakeveil.functions.names import column, quote_name
from lakeveil.functions.secret import Secret
from lakeveil.operators.protect import Encryptor, with_email_token
from lakeveil.operators.skew import skew_join, two_sided_skew_join

_TOKEN_COL = "email_token"


@dataclass(frozen=True)
class SubjectStore:
    """A store with encrypted ``sensitive`` columns, searchable by a token of ``email``.

    Tickets have ``ticket_id`` and the same ``email`` column. Matching ignores case and leading or
    trailing spaces.
    """

    secret: Secret
    key: str
    email: str
    sensitive: Sequence[str]

    def protect(self, df: DataFrame) -> DataFrame:
        """Add the email token and encrypt the sensitive columns for storage."""
        tokenized_df = with_email_token(df, self.email, self.secret, _TOKEN_COL)
        return self._encryptor.protect(tokenized_df, self.sensitive)

    def answer(self, store_df: DataFrame, tickets_df: DataFrame) -> DataFrame:
        """Join tickets to stored rows on the email token and decrypt only the matching rows."""
        matched_df = two_sided_skew_join(store_df, self._asked(tickets_df), _TOKEN_COL)
        output_cols = [
            quote_name(name) for name in store_df.columns if name != _TOKEN_COL
        ]
        return self._encryptor.reveal(
            matched_df.select("ticket_id", *output_cols), self.sensitive
        )

    def unanswered(self, store_df: DataFrame, tickets_df: DataFrame) -> DataFrame:
        """Return the IDs of tickets whose email address is blank or not in the store."""
        stored_tokens_df = store_df.select(_TOKEN_COL).distinct()
        return skew_join(
            self._asked(tickets_df), stored_tokens_df, _TOKEN_COL, "left_anti"
        ).select("ticket_id")

    def _asked(self, tickets_df: DataFrame) -> DataFrame:
        emails_df = tickets_df.select("ticket_id", column(self.email))
        return with_email_token(emails_df, self.email, self.secret, _TOKEN_COL).select(
            "ticket_id", _TOKEN_COL
        )

    @property
    def _encryptor(self) -> Encryptor:
        return Encryptor(self.secret, bind_to=self.key)
