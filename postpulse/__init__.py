"""postpulse: time-windowed trend analytics on social-media posts, built on Spark.

The package reads archived or freshly landed posts, resolves the text each post
contributes, and computes windowed reports (top hashtags, keywords, watched
words and authors) plus the data-quality, feed and graph jobs around them.
Every job is a lazy DataFrame plan; nothing is collected to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
