import sys

from termrank.cli import main

sys.exit(main())
