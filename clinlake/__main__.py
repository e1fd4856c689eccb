"""Entry point for `python -m clinlake`, also usable as the script for `spark-submit`."""

import sys

from clinlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
