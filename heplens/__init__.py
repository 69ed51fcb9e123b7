"""heplens: Spark jobs for training and evaluating binary classifiers on
multi-channel detector images.

The package turns extracted image archives into validated sample tables,
unpacks and augments image tensors reproducibly, assigns training batches,
scores and fits models, computes exact ROC curves, AUC and loss from stored
logits, and keeps resumable runs and hyperparameter sweeps as tables.

Sub-packages:

* ``sources``   - readers and writers: image archives, PNG decoding, launcher
  submissions, tracker logs, run state and checkpoint tables.
* ``functions`` - column expressions and per-batch NumPy kernels for image
  tensors, losses and reproducible random draws.
* ``operators`` - DataFrame operators: batching, metrics, run bookkeeping and
  model scoring.
* ``plans``     - multi-step jobs built from the operators (ingestion,
  validation pass, epoch reports, training).
* ``streaming`` - Structured Streaming versions of the metric and log jobs.
"""

__version__ = "0.1.0"
