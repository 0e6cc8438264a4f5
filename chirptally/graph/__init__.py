"""Iterative analyses of the reply, mention, retweet and hashtag graphs."""
