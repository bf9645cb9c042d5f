"""Select documents by key, using a Bloom filter to avoid shuffling most non-matching texts."""

from tallyloom.operators.key_set import KeySet

MAX_WORDS_SETTING = "spark.tallyloom.maxSieveWords"
DEFAULT_MAX_WORDS = 2**21


class BloomFilteredKeys(KeySet):
    """A key set for text tables, where a Bloom filter is worthwhile regardless of the broadcast threshold.

    The filter size is capped at ``MAX_WORDS_SETTING`` words. Key sets that exceed its capacity (67 million keys by
    default) are joined without it.
    """

    def _most_words(self) -> int:
        return int(
            self.ids.sparkSession.conf.get(MAX_WORDS_SETTING, str(DEFAULT_MAX_WORDS))
        )
