"""Jobs that prepare text, web pages and embeddings as language-model training data.

Each module holds one operator with a general DataFrame interface and a
``run_*`` job that applies it to the stored tables of a folder. Only this
package's own modules and the corpus pipeline use it.
"""
