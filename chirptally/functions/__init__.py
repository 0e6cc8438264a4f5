"""Column expressions for text and time processing.

All run in the JVM except ``extract_unicode_words``, which uses an Arrow UDF.
"""
