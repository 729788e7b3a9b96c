"""Ten-class multinomial logistic regression by L-BFGS on LIBSVM points, 60/40 split.

    python -m tessera.jobs.logistic_regression --input POINTS.libsvm --output OUT

Saves the model, reloads it, scores the test side with the reloaded copy and reports
accuracy and the confusion matrix.
"""

from __future__ import annotations

import sys

from pyspark.ml.classification import LogisticRegressionModel

from tessera.jobs import classifiers as C
from tessera.jobs.common import out, parser, save_model, session, write_mode
from tessera.operators import ml as L


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = session(args, "logistic-regression")
    train, test = C.load_split(spark, args.input, 0.4)
    train = L.with_num_classes(train, "label", 10).persist()
    model = L.logistic_regression(100).fit(train)
    save_model(model, out(args, "model"), args)
    reloaded = LogisticRegressionModel.load(out(args, "model"))
    scored = reloaded.transform(test).persist()
    C.report_accuracy(scored, args.output, write_mode(args))
    C.report_confusion(scored, args.output, write_mode(args))
    return 0


if __name__ == "__main__":
    sys.exit(main())
