"""Random forest (3 Gini trees, depth 4, square-root feature subsets) on LIBSVM points.

    python -m tessera.jobs.random_forest --input POINTS.libsvm --output OUT

70/30 split; prints the forest, saves the model, reports accuracy, the confusion
matrix and precision and recall by threshold.
"""

from __future__ import annotations

import sys

from tessera.jobs import classifiers as C
from tessera.jobs.common import out, parser, save_model, session, write_mode
from tessera.operators import ml as L
from tessera.sources.sinks import write_csv


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = session(args, "random-forest")
    train, test = C.load_split(spark, args.input, 0.3)
    model = L.random_forest(3, 4, 32, C.SEED).fit(train.persist())
    print(model.toDebugString)
    save_model(model, out(args, "model"), args)
    write_csv(L.tree_nodes(spark, out(args, "model")), out(args, "nodes"), mode=write_mode(args))
    scored = model.transform(test).persist()
    C.report_accuracy(scored, args.output, write_mode(args))
    C.report_confusion(scored, args.output, write_mode(args))
    C.report_thresholds(scored, args.output, write_mode(args))
    return 0


if __name__ == "__main__":
    sys.exit(main())
