"""Word lists used by the reports."""

from __future__ import annotations

# Words counted by the hourly watchlist report, in report order.
WATCHLIST = ("trump", "flu", "zika", "diarrhea", "ebola", "headache", "measles")

# Terms the collector tracks: the watchlist without "trump".
TRACKED_TERMS = ("flu", "zika", "diarrhea", "ebola", "headache", "measles")

# The 115 stop words left out of the keyword report, in alphabetical order.
STOP_WORDS = tuple("""
a after am an and any are aren't as at be because been being but by can't cannot could couldn't
did didn't do does doesn't doing don't for from had hadn't has hasn't have haven't he he'd he'll
he's her him his how how's i i'd i'll i'm i've if in is isn't it it's its let's me of on or other
out she she'd she'll she's should shouldn't so such that that's the their theirs then they they're
they've this those to too very was wasn't we we'll we're we've were weren't what what's when when's
where where's which who who's why why's will with won't would wouldn't you you'd you'll you've your
yours
""".split())
