"""Prepare a text corpus for language model training: counting, filtering, deduplication, mixing and sharding.

Nothing else in the library imports this package. It is pickled by value, so it need not be installed on executors.
"""

import sys

from mastline.session import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
