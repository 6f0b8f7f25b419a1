import sys

from regtrail.cli import main

sys.exit(main())
