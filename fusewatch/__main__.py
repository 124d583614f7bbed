import sys

from fusewatch.cli import main

sys.exit(main())
