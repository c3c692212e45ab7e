"""Chat formatting with compiled templates. See :mod:`graftline.llm.chat.formatting` for the Spark job."""
