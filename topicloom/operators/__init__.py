"""DataFrame transformations.

The data may be heavily skewed towards any single post, author, tag or text. The operators therefore
aggregate before joining or ranking, salt the joins that can't be pre-aggregated, and broadcast
only data of bounded size.
"""
