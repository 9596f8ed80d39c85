"""DataFrame transformations that implement the core logic of the jobs.

* Summaries: ``summaries`` builds them and ``constraints`` validates them.
* Changes: ``changes`` decodes messages, ``records`` reads the summary topic, and ``merge`` keeps
  the latest version of each row.
* Indexing: ``prose`` renders records as text, ``encoders`` and ``onnx_encoder`` embed them, and
  ``entries`` builds the rows of a collection.
* Search: ``retrieval`` and ``keywords`` turn questions into filters for ``similarity``, the exact
  similarity join whose tasks run ``blocks``. ``approximate`` and ``cells`` prune it with an index.
* Answers: ``answers`` builds contexts and statuses, and ``generators`` calls the model.
* Training: ``pairs`` generates examples, and ``tuning`` fits the ``models`` or a ``transformer``.
* Evaluation: ``metrics`` evaluates an encoder, and ``grading`` scores hits and answers.
* Shared: ``balance`` handles join skew, ``ordering`` ranks large groups, ``matrices`` sums weights.
"""
