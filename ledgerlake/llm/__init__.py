"""Operators that prepare a text corpus for training language models."""

import sys

from ledgerlake.session import ship_by_value

ship_by_value(sys.modules[__name__])
