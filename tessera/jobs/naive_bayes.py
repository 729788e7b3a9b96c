"""Multinomial naive Bayes on LIBSVM points: 60/40 split, accuracy, saved model, PR by threshold.

    python -m tessera.jobs.naive_bayes --input POINTS.libsvm --output OUT
"""

from __future__ import annotations

import sys

from tessera.jobs import classifiers as C
from tessera.jobs.common import out, parser, save_model, session, write_mode
from tessera.operators import ml as L


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = session(args, "naive-bayes")
    train, test = C.load_split(spark, args.input, 0.4)
    model = L.naive_bayes(1.0).fit(train.persist())
    save_model(model, out(args, "model"), args)
    scored = model.transform(test).persist()
    C.report_accuracy(scored, args.output, write_mode(args))
    C.report_thresholds(scored, args.output, write_mode(args))
    return 0


if __name__ == "__main__":
    sys.exit(main())
