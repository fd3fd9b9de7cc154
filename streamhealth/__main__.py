import sys

from streamhealth.cli import main

sys.exit(main())
