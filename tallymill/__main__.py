import sys

from tallymill.cli import main

sys.exit(main())
